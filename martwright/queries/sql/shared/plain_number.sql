'-?\d{1,18}(\.\d+)?'
