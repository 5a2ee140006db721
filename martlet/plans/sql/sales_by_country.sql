-- Units per supplier country over clean lines joined to clean product and supplier.
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE id IS NOT NULL AND customer_id IS NOT NULL AND status IS NOT NULL AND created_at IS NOT NULL),
     i AS (SELECT DISTINCT * FROM order_item
           WHERE id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL
             AND coupon_id IS NOT NULL),
     p AS (SELECT DISTINCT * FROM product
           WHERE id IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL AND category_id IS NOT NULL
             AND supplier_id IS NOT NULL),
     s AS (SELECT DISTINCT * FROM suppliers WHERE id IS NOT NULL AND name IS NOT NULL AND country IS NOT NULL)
SELECT s.country AS country, CAST(SUM(i.amount) AS BIGINT) AS amount
FROM o JOIN i ON o.id = i.order_id JOIN p ON i.product_id = p.id JOIN s ON p.supplier_id = s.id
GROUP BY s.country
ORDER BY amount DESC, country
