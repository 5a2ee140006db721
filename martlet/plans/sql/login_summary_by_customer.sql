-- Sign-in attempts, successes, failures and success rate per customer.
WITH la AS (SELECT DISTINCT * FROM login_attempts
            WHERE id IS NOT NULL AND customer_id IS NOT NULL AND succeeded IS NOT NULL AND attempted_at IS NOT NULL)
SELECT customer_id, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE succeeded) AS successes,
       COUNT(*) FILTER (WHERE NOT succeeded) AS failures, MIN(attempted_at) AS first_attempt_at,
       MAX(attempted_at) AS last_attempt_at,
       COUNT(*) FILTER (WHERE succeeded) / CAST(COUNT(*) AS DOUBLE) AS success_rate
FROM la GROUP BY 1 ORDER BY 1
