-- Each clean order with the latest successful sign-in at or before it.
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE id IS NOT NULL AND customer_id IS NOT NULL AND status IS NOT NULL AND created_at IS NOT NULL),
     la AS (SELECT DISTINCT * FROM login_attempts
            WHERE id IS NOT NULL AND customer_id IS NOT NULL AND succeeded IS NOT NULL AND attempted_at IS NOT NULL),
     okl AS (SELECT id, customer_id, attempted_at FROM la WHERE succeeded),
     cand AS (SELECT o.id AS order_id, o.customer_id, o.created_at, o.status,
                    arg_max(okl.id, struct_pack(t := okl.attempted_at, i := okl.id)) AS login_id,
                    MAX(okl.attempted_at) AS last_login_at
             FROM o LEFT JOIN okl ON okl.customer_id = o.customer_id AND okl.attempted_at <= o.created_at
             GROUP BY o.id, o.customer_id, o.created_at, o.status)
SELECT order_id, customer_id, created_at, status, login_id, last_login_at FROM cand
