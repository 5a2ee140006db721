-- Distinct orders, mean line value and spend per customer over the fact.
WITH fact AS (
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE id IS NOT NULL AND customer_id IS NOT NULL AND status IS NOT NULL AND created_at IS NOT NULL),
     i AS (SELECT DISTINCT * FROM order_item
           WHERE id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL
             AND coupon_id IS NOT NULL),
     p AS (SELECT DISTINCT * FROM product
           WHERE id IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL AND category_id IS NOT NULL
             AND supplier_id IS NOT NULL),
     k AS (SELECT DISTINCT * FROM coupons WHERE id IS NOT NULL AND discount_percent IS NOT NULL)
SELECT o.id AS id_x, o.customer_id, o.status, o.created_at,
       i.id AS id_y, i.order_id, i.product_id, i.amount, i.coupon_id,
       p.id, p.name, p.price, p.category_id, p.supplier_id,
       k.id AS id_coupons, k.discount_percent
FROM o JOIN i ON o.id = i.order_id JOIN p ON i.product_id = p.id JOIN k ON i.coupon_id = k.id
)
SELECT customer_id, COUNT(DISTINCT order_id) AS purchase_count,
       CAST(SUM(price * amount) AS DOUBLE) / COUNT(*) AS avg_order_value,
       CAST(SUM(price * amount) AS DOUBLE) AS total_spending
FROM fact GROUP BY customer_id ORDER BY customer_id
