-- Clean orders per month and exact status.
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE id IS NOT NULL AND customer_id IS NOT NULL AND status IS NOT NULL AND created_at IS NOT NULL)
SELECT strftime(created_at, '%Y-%m') AS order_month, status, COUNT(*) AS orders FROM o GROUP BY 1, 2 ORDER BY 1, 2
