-- Rows in, distinct rows and clean rows per raw table.
SELECT 'coupons' AS table_name, (SELECT COUNT(*) FROM coupons) AS rows_in,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM coupons)) AS rows_distinct,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM coupons WHERE id IS NOT NULL AND discount_percent IS NOT NULL)) AS rows_clean
UNION ALL
SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM customers) AS rows_in,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)) AS rows_distinct,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers WHERE id IS NOT NULL AND name IS NOT NULL)) AS rows_clean
UNION ALL
SELECT 'login_attempts' AS table_name, (SELECT COUNT(*) FROM login_attempts) AS rows_in,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM login_attempts)) AS rows_distinct,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM login_attempts WHERE id IS NOT NULL AND customer_id IS NOT NULL AND succeeded IS NOT NULL AND attempted_at IS NOT NULL)) AS rows_clean
UNION ALL
SELECT 'order_item' AS table_name, (SELECT COUNT(*) FROM order_item) AS rows_in,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_item)) AS rows_distinct,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_item WHERE id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL AND coupon_id IS NOT NULL)) AS rows_clean
UNION ALL
SELECT 'product' AS table_name, (SELECT COUNT(*) FROM product) AS rows_in,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product)) AS rows_distinct,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product WHERE id IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL AND category_id IS NOT NULL AND supplier_id IS NOT NULL)) AS rows_clean
UNION ALL
SELECT 'product_category' AS table_name, (SELECT COUNT(*) FROM product_category) AS rows_in,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product_category)) AS rows_distinct,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product_category WHERE id IS NOT NULL AND name IS NOT NULL)) AS rows_clean
UNION ALL
SELECT 'shop_orders' AS table_name, (SELECT COUNT(*) FROM shop_orders) AS rows_in,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS rows_distinct,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders WHERE id IS NOT NULL AND customer_id IS NOT NULL AND status IS NOT NULL AND created_at IS NOT NULL)) AS rows_clean
UNION ALL
SELECT 'suppliers' AS table_name, (SELECT COUNT(*) FROM suppliers) AS rows_in,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM suppliers)) AS rows_distinct,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM suppliers WHERE id IS NOT NULL AND name IS NOT NULL AND country IS NOT NULL)) AS rows_clean
ORDER BY table_name
