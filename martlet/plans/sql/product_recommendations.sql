-- The ten product names most similar to what each customer bought, without those they bought.
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE id IS NOT NULL AND customer_id IS NOT NULL AND status IS NOT NULL AND created_at IS NOT NULL),
     i AS (SELECT DISTINCT * FROM order_item
           WHERE id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL
             AND coupon_id IS NOT NULL),
     p AS (SELECT DISTINCT * FROM product
           WHERE id IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL AND category_id IS NOT NULL
             AND supplier_id IS NOT NULL),
     k AS (SELECT DISTINCT * FROM coupons WHERE id IS NOT NULL AND discount_percent IS NOT NULL),
     fact AS (SELECT o.customer_id, i.order_id, p.name
              FROM o JOIN i ON o.id = i.order_id JOIN p ON i.product_id = p.id JOIN k ON i.coupon_id = k.id),
     held AS (SELECT DISTINCT order_id, name FROM fact),
     n AS (SELECT name, COUNT(*) AS orders FROM held GROUP BY name),
     pairs AS (SELECT a.name AS a, b.name AS b, COUNT(*) AS orders
               FROM held a JOIN held b ON a.order_id = b.order_id AND a.name <> b.name GROUP BY 1, 2),
     alike AS (SELECT a, b, pairs.orders / SQRT(CAST(na.orders * nb.orders AS DOUBLE)) AS similarity
                 FROM pairs JOIN n na ON na.name = a JOIN n nb ON nb.name = b),
     bought AS (SELECT DISTINCT customer_id, name FROM fact),
     scored AS (SELECT customer_id, b AS name, SUM(similarity) AS score
                FROM bought JOIN alike ON bought.name = alike.a GROUP BY 1, 2)
SELECT customer_id, CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY score DESC, name) AS INTEGER) AS rank,
       name, score
FROM scored ANTI JOIN bought USING (customer_id, name)
QUALIFY rank <= 10
ORDER BY customer_id, rank
