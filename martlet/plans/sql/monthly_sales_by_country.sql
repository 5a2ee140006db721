-- Units and revenue per month and supplier country.
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE id IS NOT NULL AND customer_id IS NOT NULL AND status IS NOT NULL AND created_at IS NOT NULL),
     i AS (SELECT DISTINCT * FROM order_item
           WHERE id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL
             AND coupon_id IS NOT NULL),
     p AS (SELECT DISTINCT * FROM product
           WHERE id IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL AND category_id IS NOT NULL
             AND supplier_id IS NOT NULL),
     s AS (SELECT DISTINCT * FROM suppliers WHERE id IS NOT NULL AND name IS NOT NULL AND country IS NOT NULL),
     lines AS (SELECT o.id AS id_x, o.customer_id, o.status, o.created_at,
                  i.id AS id_y, i.order_id, i.product_id, i.amount, i.coupon_id
           FROM o JOIN i ON o.id = i.order_id),
     ctry AS (SELECT lines.*, p.price, p.category_id, s.id AS supplier_id, s.name AS supplier_name, s.country
          FROM lines JOIN p ON lines.product_id = p.id JOIN s ON p.supplier_id = s.id)
SELECT strftime(created_at, '%Y-%m') AS order_month, country, CAST(SUM(amount) AS BIGINT) AS amount,
       CAST(SUM(price * amount) AS DOUBLE) AS revenue FROM ctry GROUP BY 1, 2 ORDER BY 1, 2
