-- Raw references that point to no existing parent row.
SELECT 'order_item.order_id' AS reference, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)) AS dangling_rows,
       COUNT(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)) AS dangling_keys
FROM order_item WHERE order_id IS NOT NULL
UNION ALL
SELECT 'order_item.product_id' AS reference, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE product_id NOT IN (SELECT id FROM product WHERE id IS NOT NULL)) AS dangling_rows,
       COUNT(DISTINCT product_id) FILTER (WHERE product_id NOT IN (SELECT id FROM product WHERE id IS NOT NULL)) AS dangling_keys
FROM order_item WHERE product_id IS NOT NULL
UNION ALL
SELECT 'order_item.coupon_id' AS reference, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE coupon_id NOT IN (SELECT id FROM coupons WHERE id IS NOT NULL)) AS dangling_rows,
       COUNT(DISTINCT coupon_id) FILTER (WHERE coupon_id NOT IN (SELECT id FROM coupons WHERE id IS NOT NULL)) AS dangling_keys
FROM order_item WHERE coupon_id IS NOT NULL
UNION ALL
SELECT 'product.category_id' AS reference, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE category_id NOT IN (SELECT id FROM product_category WHERE id IS NOT NULL)) AS dangling_rows,
       COUNT(DISTINCT category_id) FILTER (WHERE category_id NOT IN (SELECT id FROM product_category WHERE id IS NOT NULL)) AS dangling_keys
FROM product WHERE category_id IS NOT NULL
UNION ALL
SELECT 'product.supplier_id' AS reference, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE supplier_id NOT IN (SELECT id FROM suppliers WHERE id IS NOT NULL)) AS dangling_rows,
       COUNT(DISTINCT supplier_id) FILTER (WHERE supplier_id NOT IN (SELECT id FROM suppliers WHERE id IS NOT NULL)) AS dangling_keys
FROM product WHERE supplier_id IS NOT NULL
UNION ALL
SELECT 'shop_orders.customer_id' AS reference, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)) AS dangling_rows,
       COUNT(DISTINCT customer_id) FILTER (WHERE customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)) AS dangling_keys
FROM shop_orders WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'login_attempts.customer_id' AS reference, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)) AS dangling_rows,
       COUNT(DISTINCT customer_id) FILTER (WHERE customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)) AS dangling_keys
FROM login_attempts WHERE customer_id IS NOT NULL
ORDER BY reference
