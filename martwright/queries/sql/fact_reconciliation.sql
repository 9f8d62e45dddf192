WITH ${purchases},
orders AS (
    SELECT DISTINCT year(order_purchase_timestamp) AS order_purchase_year, order_status, order_id FROM kept_orders
),
placed AS (
    SELECT order_purchase_year, order_status, order_id, count(DISTINCT (customer_state, customer_city)) AS places
    FROM purchases GROUP BY ALL
)
SELECT o.order_purchase_year, o.order_status, count(o.order_id) AS fact_order_count,
       coalesce(sum(places), 0)::BIGINT AS geography_order_count, count(o.order_id) - count(places) AS unmatched_orders,
       coalesce(sum(places - 1), 0)::BIGINT AS extra_counts
FROM orders o LEFT JOIN placed p
  ON o.order_id = p.order_id AND o.order_status = p.order_status
      AND o.order_purchase_year IS NOT DISTINCT FROM p.order_purchase_year
GROUP BY ALL
