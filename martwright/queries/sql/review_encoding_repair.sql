WITH RECURSIVE steps AS (
    SELECT DISTINCT review_comment_message AS original, review_comment_message AS message, 0 AS repairs
    FROM shop_order_reviews
    UNION ALL
    SELECT * FROM (
        SELECT original, try(decode(unhex(array_to_string(
                   list_transform(regexp_extract_all(message, '(?s).'),
                       lambda letter: printf('%02x', unicode(letter) % 256)), '')
               ))) AS message, repairs + 1
        FROM steps WHERE regexp_full_match(message, '[\x00-\xff]*[\x80-\xff][\x00-\xff]*'))
    WHERE message IS NOT NULL
),
repaired AS (SELECT * FROM steps QUALIFY row_number() OVER (PARTITION BY original ORDER BY repairs DESC) = 1)
SELECT review_id, order_id, message, repairs
FROM shop_order_reviews JOIN repaired ON review_comment_message IS NOT DISTINCT FROM original
