-- The pattern lists the sizes and grades that may follow a product's name.
WITH live AS (SELECT order_id FROM user_actions GROUP BY order_id HAVING count(*) FILTER (action = 'cancel_order') = 0),
od AS (SELECT DISTINCT order_id, creation_time, product_ids FROM delivery_orders WHERE order_id IN (SELECT order_id FROM live)),
p AS (SELECT product_id, price, regexp_replace(trim(split_part(lower(nfc_normalize(name)), '—', 1)),
    '(\s+([0-9]+(,[0-9]+)?\s*(г|кг|мл|л|шт)|фермерский|премиум|эконом|био|весовой|в ассортименте))+$', '') AS family
    FROM products WHERE price IS NOT NULL),
s AS (SELECT date, family, count(*) AS units, sum(price) AS revenue
    FROM (SELECT CAST(creation_time AS DATE) AS date, unnest(product_ids) AS product_id FROM od) JOIN p USING (product_id) GROUP BY ALL),
t AS (SELECT *, CAST(revenue * 100 AS BIGINT) AS c, CAST(sum(revenue) OVER (PARTITION BY date) * 100 AS BIGINT) AS total FROM s)
SELECT date, family, units, revenue, CASE WHEN total <> 0 THEN ((20000 * c + total) // (2 * total)) / 100.0 END AS share FROM t
