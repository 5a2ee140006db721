-- Clean customers whose id has no clean order.
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE id IS NOT NULL AND customer_id IS NOT NULL AND status IS NOT NULL AND created_at IS NOT NULL),
     u AS (SELECT DISTINCT * FROM customers WHERE id IS NOT NULL AND name IS NOT NULL)
SELECT u.id, u.name FROM u WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.customer_id = u.id)
