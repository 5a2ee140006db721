-- Clean orders joined to their clean lines.
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE id IS NOT NULL AND customer_id IS NOT NULL AND status IS NOT NULL AND created_at IS NOT NULL),
     i AS (SELECT DISTINCT * FROM order_item
           WHERE id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL
             AND coupon_id IS NOT NULL),
     lines AS (SELECT o.id AS id_x, o.customer_id, o.status, o.created_at,
                  i.id AS id_y, i.order_id, i.product_id, i.amount, i.coupon_id
           FROM o JOIN i ON o.id = i.order_id)
SELECT * FROM lines
