-- Units and lines per day, every day of the span.
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE id IS NOT NULL AND customer_id IS NOT NULL AND status IS NOT NULL AND created_at IS NOT NULL),
     i AS (SELECT DISTINCT * FROM order_item
           WHERE id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL
             AND coupon_id IS NOT NULL),
     lines AS (SELECT o.id AS id_x, o.customer_id, o.status, o.created_at,
                  i.id AS id_y, i.order_id, i.product_id, i.amount, i.coupon_id
           FROM o JOIN i ON o.id = i.order_id),
     d AS (SELECT CAST(created_at AS DATE) AS day, SUM(amount) AS total_sales, COUNT(*) AS n FROM lines GROUP BY 1),
     spine AS (SELECT CAST(unnest(generate_series((SELECT MIN(day) FROM d), (SELECT MAX(day) FROM d), INTERVAL 1 DAY)) AS DATE) AS day)
SELECT spine.day, CAST(COALESCE(d.total_sales, 0) AS BIGINT) AS total_sales, CAST(COALESCE(d.n, 0) AS BIGINT) AS number_of_lines
FROM spine LEFT JOIN d ON spine.day = d.day ORDER BY spine.day
