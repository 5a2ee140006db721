-- Orders per whole day of lateness behind earlier-arrived orders.
WITH r AS (SELECT id, created_at FROM shop_orders WHERE id IS NOT NULL AND created_at IS NOT NULL),
     m AS (SELECT *, MAX(created_at) OVER (ORDER BY id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM r),
     l AS (SELECT CASE WHEN prev IS NULL OR prev <= created_at THEN 0
                   ELSE CAST(floor(epoch_us(prev - created_at) / 86400000000) AS BIGINT) END AS lateness_days FROM m)
SELECT lateness_days, COUNT(*) AS orders FROM l GROUP BY 1 ORDER BY 1
