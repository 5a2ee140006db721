-- Label values that share a trimmed, lower-cased form with another value.
WITH v AS (
  SELECT 'shop_orders.status' AS label, status AS variant, COUNT(*) AS rows FROM shop_orders WHERE status IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'product.name', name, COUNT(*) FROM product WHERE name IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'product_category.name', name, COUNT(*) FROM product_category WHERE name IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'suppliers.country', country, COUNT(*) FROM suppliers WHERE country IS NOT NULL GROUP BY 2
), k AS (
  SELECT *, lower(trim(variant)) AS canonical FROM v
), n AS (
  SELECT *, COUNT(*) OVER (PARTITION BY label, canonical) AS variants FROM k
)
SELECT label, canonical, variant, rows, variants FROM n WHERE variants >= 2
ORDER BY label, canonical, variant
