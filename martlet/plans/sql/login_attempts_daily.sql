-- Sign-in attempts, failures and distinct customers per day.
WITH la AS (SELECT DISTINCT * FROM login_attempts
            WHERE id IS NOT NULL AND customer_id IS NOT NULL AND succeeded IS NOT NULL AND attempted_at IS NOT NULL)
SELECT CAST(attempted_at AS DATE) AS day, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE NOT succeeded) AS failures,
       COUNT(DISTINCT customer_id) AS distinct_customers FROM la GROUP BY 1 ORDER BY 1
