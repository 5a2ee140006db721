-- Share of each first-order month's customers active in each later month.
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE id IS NOT NULL AND customer_id IS NOT NULL AND status IS NOT NULL AND created_at IS NOT NULL),
     i AS (SELECT DISTINCT * FROM order_item
           WHERE id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL
             AND coupon_id IS NOT NULL),
     p AS (SELECT DISTINCT * FROM product
           WHERE id IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL AND category_id IS NOT NULL
             AND supplier_id IS NOT NULL),
     k AS (SELECT DISTINCT * FROM coupons WHERE id IS NOT NULL AND discount_percent IS NOT NULL),
     lines AS (SELECT o.id AS id_x, o.customer_id, o.status, o.created_at,
                  i.id AS id_y, i.order_id, i.product_id, i.amount, i.coupon_id
           FROM o JOIN i ON o.id = i.order_id),
     fact AS (SELECT lines.*, p.id, p.name, p.price, p.category_id, p.supplier_id,
                 k.id AS id_coupons, k.discount_percent
          FROM lines JOIN p ON lines.product_id = p.id JOIN k ON lines.coupon_id = k.id),
     act AS (SELECT DISTINCT customer_id, date_trunc('month', created_at) AS month FROM fact),
     coh AS (SELECT customer_id, MIN(month) AS cohort FROM act GROUP BY 1),
     sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM coh GROUP BY 1)
SELECT strftime(coh.cohort, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', coh.cohort, act.month) AS INTEGER) AS months_since,
       COUNT(*) AS active_customers, MAX(sizes.cohort_size) AS cohort_size,
       COUNT(*) / CAST(MAX(sizes.cohort_size) AS DOUBLE) AS retention
FROM act JOIN coh USING (customer_id) JOIN sizes ON sizes.cohort = coh.cohort
GROUP BY coh.cohort, act.month ORDER BY 1, 2
