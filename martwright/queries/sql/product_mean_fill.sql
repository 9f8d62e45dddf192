WITH filled AS (
    SELECT product_id, product_category_name,
           coalesce(COLUMNS('_(g|cm)$')::DOUBLE,
                    CASE WHEN product_category_name IS NOT NULL
                         THEN avg(COLUMNS('_(g|cm)$')) OVER (PARTITION BY product_category_name) END,
                    avg(COLUMNS('_(g|cm)$')) OVER ()),
           list_count([product_weight_g, product_length_cm, product_height_cm, product_width_cm]) AS known
    FROM shop_products
)
SELECT * EXCLUDE (known),
       (list_count([product_weight_g, product_length_cm, product_height_cm, product_width_cm]) - known)::INTEGER
           AS filled_count
FROM filled
