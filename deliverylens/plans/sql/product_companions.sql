WITH live AS (SELECT order_id FROM user_actions GROUP BY order_id HAVING count(*) FILTER (action = 'cancel_order') = 0),
b AS (SELECT DISTINCT order_id, pid FROM (SELECT order_id, unnest(product_ids) AS pid FROM delivery_orders WHERE order_id IN (SELECT order_id FROM live))
    WHERE pid IN (SELECT product_id FROM products)),
held AS (SELECT pid, count(*) AS n FROM b GROUP BY pid),
pairs AS (SELECT x.pid AS p, y.pid AS q, count(*) AS n FROM b x JOIN b y ON x.order_id = y.order_id AND x.pid <> y.pid GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY p ORDER BY n DESC, q) AS r FROM pairs)
SELECT p AS product_id, r AS rank, q AS companion_id, ranked.n AS together,
    ((2 * 10000 * ranked.n + a.n) // (2 * a.n)) / 100.0 AS confidence,
    ranked.n * (SELECT count(DISTINCT order_id) FROM b) / (CAST(a.n AS DOUBLE) * c.n) AS lift
FROM ranked JOIN held a ON a.pid = p JOIN held c ON c.pid = q WHERE r <= 10
