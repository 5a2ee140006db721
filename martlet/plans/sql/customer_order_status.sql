-- Latest order time and joined line count per known customer.
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE id IS NOT NULL AND customer_id IS NOT NULL AND status IS NOT NULL AND created_at IS NOT NULL),
     i AS (SELECT DISTINCT * FROM order_item
           WHERE id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL
             AND coupon_id IS NOT NULL),
     p AS (SELECT DISTINCT * FROM product
           WHERE id IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL AND category_id IS NOT NULL
             AND supplier_id IS NOT NULL),
     c AS (SELECT DISTINCT * FROM customers WHERE id IS NOT NULL AND name IS NOT NULL)
SELECT o.customer_id, MAX(o.created_at) AS created_at, COUNT(o.status) AS status
FROM o JOIN i ON o.id = i.order_id JOIN p ON i.product_id = p.id JOIN c ON o.customer_id = c.id
GROUP BY o.customer_id
ORDER BY created_at DESC, customer_id
