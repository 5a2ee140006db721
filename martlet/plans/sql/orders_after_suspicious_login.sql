-- Orders within 30 days after a sign-in that followed at least five failed ones.
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE id IS NOT NULL AND customer_id IS NOT NULL AND status IS NOT NULL AND created_at IS NOT NULL),
     l AS (SELECT DISTINCT * FROM login_attempts
           WHERE id IS NOT NULL AND customer_id IS NOT NULL AND succeeded IS NOT NULL AND attempted_at IS NOT NULL),
     runs AS (SELECT *, COUNT(*) FILTER (succeeded) OVER (PARTITION BY customer_id ORDER BY attempted_at, id
                                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
              FROM l),
     counted AS (SELECT *, COUNT(*) FILTER (NOT succeeded) OVER (PARTITION BY customer_id, run) AS failures FROM runs)
SELECT o.id AS order_id, o.customer_id, o.created_at, o.status, c.id AS login_id, c.attempted_at AS signed_in_at,
       c.failures
FROM o JOIN counted c ON o.customer_id = c.customer_id AND c.succeeded AND c.failures >= 5
  AND c.attempted_at <= o.created_at AND c.attempted_at >= o.created_at - INTERVAL 30 DAY
QUALIFY ROW_NUMBER() OVER (PARTITION BY o.id, o.customer_id, o.created_at, o.status
                           ORDER BY c.attempted_at DESC, c.id DESC) = 1
