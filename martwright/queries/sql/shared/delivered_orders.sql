delivered_orders AS (
    SELECT fields[list_position(header, 'ORDER_ID')] AS order_id,
           fields[list_position(header, 'CUSTOMER_ID')] AS customer_id,
           fields[list_position(header, 'ORDER_STATUS')] AS order_status,
           fields[list_position(header, 'ORDER_PURCHASE_TIMESTAMP')] AS order_purchase_timestamp,
           fields[list_position(header, 'ORDER_APPROVED_AT')] AS order_approved_at,
           fields[list_position(header, 'ORDER_DELIVERED_CARRIER_DATE')] AS order_delivered_carrier_date,
           fields[list_position(header, 'ORDER_DELIVERED_CUSTOMER_DATE')] AS order_delivered_customer_date,
           fields[list_position(header, 'ORDER_ESTIMATED_DELIVERY_DATE')] AS order_estimated_delivery_date,
           file_id, arrived_at, record_number, is_current
    FROM records WHERE table_name = 'SHOP_ORDERS'
),
current_orders AS (
    SELECT * EXCLUDE (file_id, arrived_at, record_number, is_current) FROM delivered_orders WHERE is_current
),
current_customers AS (
    SELECT fields[list_position(header, 'CUSTOMER_ID')] AS customer_id,
           fields[list_position(header, 'CUSTOMER_UNIQUE_ID')] AS customer_unique_id,
           fields[list_position(header, 'CUSTOMER_ZIP_CODE_PREFIX')] AS customer_zip_code_prefix,
           fields[list_position(header, 'CUSTOMER_CITY')] AS customer_city,
           fields[list_position(header, 'CUSTOMER_STATE')] AS customer_state
    FROM records WHERE table_name = 'SHOP_CUSTOMERS' AND is_current
)
