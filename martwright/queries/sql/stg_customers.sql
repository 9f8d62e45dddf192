SELECT * REPLACE (
    CASE WHEN regexp_full_match(customer_zip_code_prefix, '\d{1,9}')
         THEN try_cast(customer_zip_code_prefix AS INTEGER) END AS customer_zip_code_prefix)
FROM shop_customers
