-- Gap-filled monthly metrics and unit growth over the fact.
WITH fact AS (
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE id IS NOT NULL AND customer_id IS NOT NULL AND status IS NOT NULL AND created_at IS NOT NULL),
     i AS (SELECT DISTINCT * FROM order_item
           WHERE id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL
             AND coupon_id IS NOT NULL),
     p AS (SELECT DISTINCT * FROM product
           WHERE id IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL AND category_id IS NOT NULL
             AND supplier_id IS NOT NULL),
     k AS (SELECT DISTINCT * FROM coupons WHERE id IS NOT NULL AND discount_percent IS NOT NULL)
SELECT o.id AS id_x, o.customer_id, o.status, o.created_at,
       i.id AS id_y, i.order_id, i.product_id, i.amount, i.coupon_id,
       p.id, p.name, p.price, p.category_id, p.supplier_id,
       k.id AS id_coupons, k.discount_percent
FROM o JOIN i ON o.id = i.order_id JOIN p ON i.product_id = p.id JOIN k ON i.coupon_id = k.id
)
, m AS (SELECT date_trunc('month', created_at) AS month,
              SUM(amount) AS total_sales,
              SUM(price * amount) AS revenue,
              SUM(CAST(order_id AS HUGEINT) * amount) AS id_amount,
              COUNT(*) AS n
       FROM fact GROUP BY 1),
  spine AS (SELECT unnest(generate_series((SELECT MIN(month) FROM m), (SELECT MAX(month) FROM m), INTERVAL 1 MONTH)) AS month),
  f AS (SELECT s.month, COALESCE(m.total_sales, 0) AS total_sales, m.revenue, m.id_amount, COALESCE(m.n, 0) AS n
        FROM spine s LEFT JOIN m ON s.month = m.month),
  g AS (SELECT *, LAG(total_sales) OVER (ORDER BY month) AS prev FROM f)
SELECT CAST(last_day(month) AS TIMESTAMP) AS created_at,
       CAST(total_sales AS BIGINT) AS total_sales,
       COALESCE(CAST(revenue AS DOUBLE), 0.0) AS total_revenue,
       CAST(id_amount AS DOUBLE) / n AS average_order_value,
       CAST(n AS BIGINT) AS number_of_orders,
       CASE WHEN prev IS NULL THEN NULL
            WHEN prev = 0 AND total_sales = 0 THEN NULL
            WHEN prev = 0 THEN CAST('Infinity' AS DOUBLE)
            ELSE CAST(total_sales AS DOUBLE) / prev - 1 END AS growth_rate
FROM g ORDER BY created_at
