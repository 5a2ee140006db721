-- Units per category name and calendar year.
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE id IS NOT NULL AND customer_id IS NOT NULL AND status IS NOT NULL AND created_at IS NOT NULL),
     i AS (SELECT DISTINCT * FROM order_item
           WHERE id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL
             AND coupon_id IS NOT NULL),
     p AS (SELECT DISTINCT * FROM product
           WHERE id IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL AND category_id IS NOT NULL
             AND supplier_id IS NOT NULL),
     c AS (SELECT DISTINCT * FROM product_category WHERE id IS NOT NULL AND name IS NOT NULL),
     lines AS (SELECT o.id AS id_x, o.customer_id, o.status, o.created_at,
                  i.id AS id_y, i.order_id, i.product_id, i.amount, i.coupon_id
           FROM o JOIN i ON o.id = i.order_id),
     cat AS (SELECT lines.*, p.price, p.name, c.name AS name_category
         FROM lines JOIN p ON lines.product_id = p.id JOIN c ON p.category_id = c.id)
SELECT name_category,
       CAST(SUM(amount) FILTER (WHERE year(created_at) = 2022) AS BIGINT) AS y2022,
       CAST(SUM(amount) FILTER (WHERE year(created_at) = 2023) AS BIGINT) AS y2023,
       CAST(SUM(amount) FILTER (WHERE year(created_at) = 2024) AS BIGINT) AS y2024
FROM cat GROUP BY 1 ORDER BY 1
