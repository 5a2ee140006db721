-- Lines, orders, units, gross revenue and granted discount per coupon.
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE id IS NOT NULL AND customer_id IS NOT NULL AND status IS NOT NULL AND created_at IS NOT NULL),
     i AS (SELECT DISTINCT * FROM order_item
           WHERE id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL
             AND coupon_id IS NOT NULL),
     p AS (SELECT DISTINCT * FROM product
           WHERE id IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL AND category_id IS NOT NULL
             AND supplier_id IS NOT NULL),
     k AS (SELECT DISTINCT * FROM coupons WHERE id IS NOT NULL AND discount_percent IS NOT NULL),
     lines AS (SELECT o.id AS id_x, o.customer_id, o.status, o.created_at,
                  i.id AS id_y, i.order_id, i.product_id, i.amount, i.coupon_id
           FROM o JOIN i ON o.id = i.order_id),
     fact AS (SELECT lines.*, p.id, p.name, p.price, p.category_id, p.supplier_id,
                 k.id AS id_coupons, k.discount_percent
          FROM lines JOIN p ON lines.product_id = p.id JOIN k ON lines.coupon_id = k.id)
SELECT id_coupons AS coupon_id, discount_percent, COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(amount) AS BIGINT) AS units, CAST(SUM(price * amount) AS DOUBLE) AS gross_revenue,
       CAST(SUM(price * amount * discount_percent) / 100 AS DOUBLE) AS discount_value
FROM fact GROUP BY 1, 2 ORDER BY 1
