-- Ids carrying differing versions of a row in the raw tables.
SELECT 'coupons' AS table_name, id, COUNT(*) AS versions, CAST(SUM(copies) AS BIGINT) AS copies
FROM (SELECT id, discount_percent, COUNT(*) AS copies FROM coupons GROUP BY ALL) GROUP BY id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'customers' AS table_name, id, COUNT(*) AS versions, CAST(SUM(copies) AS BIGINT) AS copies
FROM (SELECT id, name, COUNT(*) AS copies FROM customers GROUP BY ALL) GROUP BY id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'login_attempts' AS table_name, id, COUNT(*) AS versions, CAST(SUM(copies) AS BIGINT) AS copies
FROM (SELECT id, customer_id, succeeded, attempted_at, COUNT(*) AS copies FROM login_attempts GROUP BY ALL) GROUP BY id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'order_item' AS table_name, id, COUNT(*) AS versions, CAST(SUM(copies) AS BIGINT) AS copies
FROM (SELECT id, order_id, product_id, amount, coupon_id, COUNT(*) AS copies FROM order_item GROUP BY ALL) GROUP BY id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'product' AS table_name, id, COUNT(*) AS versions, CAST(SUM(copies) AS BIGINT) AS copies
FROM (SELECT id, name, price, category_id, supplier_id, COUNT(*) AS copies FROM product GROUP BY ALL) GROUP BY id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'product_category' AS table_name, id, COUNT(*) AS versions, CAST(SUM(copies) AS BIGINT) AS copies
FROM (SELECT id, name, COUNT(*) AS copies FROM product_category GROUP BY ALL) GROUP BY id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'shop_orders' AS table_name, id, COUNT(*) AS versions, CAST(SUM(copies) AS BIGINT) AS copies
FROM (SELECT id, customer_id, status, created_at, COUNT(*) AS copies FROM shop_orders GROUP BY ALL) GROUP BY id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'suppliers' AS table_name, id, COUNT(*) AS versions, CAST(SUM(copies) AS BIGINT) AS copies
FROM (SELECT id, name, country, COUNT(*) AS copies FROM suppliers GROUP BY ALL) GROUP BY id HAVING COUNT(*) >= 2
ORDER BY table_name, id
