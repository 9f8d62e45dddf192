WITH ${records},
translations AS (
    SELECT fields[list_position(header, 'PRODUCT_CATEGORY_NAME')] AS product_category_name,
           fields[list_position(header, 'PRODUCT_CATEGORY_NAME_ENGLISH')] AS english, count(*) AS votes
    FROM records WHERE table_name = 'PRODUCT_CATEGORY_NAME_TRANSLATION' AND is_current GROUP BY ALL
),
commonest AS (
    SELECT product_category_name, first(english ORDER BY votes DESC, english) AS product_category_name_english
    FROM translations WHERE english IS NOT NULL GROUP BY ALL
)
SELECT product_id, product_category_name, product_category_name_english, product_photos_qty, product_weight_g,
       product_length_cm, product_height_cm, product_width_cm
FROM shop_products LEFT JOIN commonest USING (product_category_name)
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY product_category_name, product_photos_qty, product_weight_g, product_length_cm, product_height_cm,
             product_width_cm) = 1
