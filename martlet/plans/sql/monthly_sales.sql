-- Units per yyyy-MM month of order time over clean lines.
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE id IS NOT NULL AND customer_id IS NOT NULL AND status IS NOT NULL AND created_at IS NOT NULL),
     i AS (SELECT DISTINCT * FROM order_item
           WHERE id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL
             AND coupon_id IS NOT NULL)
SELECT strftime(o.created_at, '%Y-%m') AS order_month, CAST(SUM(i.amount) AS BIGINT) AS amount
FROM o JOIN i ON o.id = i.order_id
GROUP BY 1
ORDER BY 1
