-- Why each raw order line is or isn't in the fact: the first outcome that applies to it.
WITH numbered AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id, order_id, product_id, amount, coupon_id) AS copy
                  FROM order_item),
     judged AS (
       SELECT COALESCE(amount, 0) AS amount, CASE
         WHEN coupon_id IS NULL AND id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
              AND amount IS NOT NULL THEN 'no_coupon'
         WHEN id IS NULL OR order_id IS NULL OR product_id IS NULL OR amount IS NULL OR coupon_id IS NULL THEN 'null_value'
         WHEN copy > 1 THEN 'duplicate'
         WHEN order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL) THEN 'unknown_order'
         WHEN order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL AND customer_id IS NOT NULL
                               AND status IS NOT NULL AND created_at IS NOT NULL) THEN 'rejected_order'
         WHEN product_id NOT IN (SELECT id FROM product WHERE id IS NOT NULL) THEN 'unknown_product'
         WHEN product_id NOT IN (SELECT id FROM product WHERE id IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL
                                 AND category_id IS NOT NULL AND supplier_id IS NOT NULL) THEN 'rejected_product'
         WHEN coupon_id NOT IN (SELECT id FROM coupons WHERE id IS NOT NULL) THEN 'unknown_coupon'
         WHEN coupon_id NOT IN (SELECT id FROM coupons WHERE id IS NOT NULL AND discount_percent IS NOT NULL)
           THEN 'rejected_coupon'
         ELSE 'in_fact' END AS outcome
       FROM numbered),
     outcomes AS (SELECT UNNEST(['no_coupon', 'null_value', 'duplicate', 'unknown_order', 'rejected_order',
                                 'unknown_product', 'rejected_product', 'unknown_coupon', 'rejected_coupon',
                                 'in_fact']) AS outcome),
     totals AS (SELECT o.outcome, COUNT(j.outcome) AS lines, CAST(COALESCE(SUM(j.amount), 0) AS BIGINT) AS units
                FROM outcomes o LEFT JOIN judged j ON o.outcome = j.outcome GROUP BY o.outcome)
SELECT outcome, lines, units, units / NULLIF(CAST(SUM(units) OVER () AS DOUBLE), 0) AS units_share
FROM totals ORDER BY outcome
