-- Longest run of consecutive failed sign-ins per customer and its start.
WITH la AS (SELECT DISTINCT * FROM login_attempts
            WHERE id IS NOT NULL AND customer_id IS NOT NULL AND succeeded IS NOT NULL AND attempted_at IS NOT NULL),
     q AS (SELECT *, SUM(CASE WHEN succeeded THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id ORDER BY attempted_at, id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM la),
     runs AS (SELECT customer_id, grp, COUNT(*) AS n, MIN(struct_pack(t := attempted_at, i := id)) AS first_row
             FROM q WHERE NOT succeeded GROUP BY 1, 2),
     best AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY n DESC, first_row.t, first_row.i) AS r FROM runs)
SELECT customer_id, CAST(n AS BIGINT) AS longest_streak, first_row.t AS streak_started_at FROM best WHERE r = 1 ORDER BY 1
