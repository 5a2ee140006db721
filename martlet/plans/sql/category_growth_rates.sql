-- Month-over-month unit growth per category with empty months filled.
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE id IS NOT NULL AND customer_id IS NOT NULL AND status IS NOT NULL AND created_at IS NOT NULL),
     i AS (SELECT DISTINCT * FROM order_item
           WHERE id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL
             AND coupon_id IS NOT NULL),
     p AS (SELECT DISTINCT * FROM product
           WHERE id IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL AND category_id IS NOT NULL
             AND supplier_id IS NOT NULL),
     c AS (SELECT DISTINCT * FROM product_category WHERE id IS NOT NULL AND name IS NOT NULL),
     lines AS (SELECT o.id AS id_x, o.customer_id, o.status, o.created_at,
                  i.id AS id_y, i.order_id, i.product_id, i.amount, i.coupon_id
           FROM o JOIN i ON o.id = i.order_id),
     cat AS (SELECT lines.*, p.price, p.name, c.name AS name_category
         FROM lines JOIN p ON lines.product_id = p.id JOIN c ON p.category_id = c.id),
     mth AS (SELECT name_category, date_trunc('month', created_at) AS month, SUM(amount) AS total_sales FROM cat GROUP BY 1, 2),
     spine AS (SELECT name_category, unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS month
              FROM mth GROUP BY 1),
     f AS (SELECT spine.name_category, spine.month, COALESCE(mth.total_sales, 0) AS total_sales
          FROM spine LEFT JOIN mth ON spine.name_category = mth.name_category AND spine.month = mth.month),
     g AS (SELECT *, LAG(total_sales) OVER (PARTITION BY name_category ORDER BY month) AS prev FROM f)
SELECT name_category, strftime(month, '%Y-%m') AS order_month, CAST(total_sales AS BIGINT) AS total_sales,
       CASE WHEN prev IS NULL THEN NULL WHEN prev = 0 AND total_sales = 0 THEN NULL
            WHEN prev = 0 THEN CAST('Infinity' AS DOUBLE) ELSE CAST(total_sales AS DOUBLE) / prev - 1 END AS growth_rate
FROM g ORDER BY 1, 2
