WITH cancelled AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'),
lc AS (SELECT user_id, order_id, time, CAST(time AS DATE) AS date FROM user_actions WHERE action = 'create_order' AND order_id NOT IN (SELECT order_id FROM cancelled)),
fod AS (SELECT user_id, min(date) AS first_order_date FROM lc GROUP BY user_id),
ufirst AS (SELECT user_id, CAST(min(time) AS DATE) AS first_date FROM user_actions GROUP BY user_id)
, d AS (SELECT l.date, count(*) AS orders, count(*) FILTER (WHERE l.date = f.first_date) AS nuo
    FROM lc l JOIN ufirst f USING (user_id) GROUP BY l.date),
fo AS (SELECT first_order_date AS date, count(*) AS n FROM fod GROUP BY 1)
SELECT date, orders, coalesce(fo.n, 0) AS first_orders, nuo AS new_users_orders, (CASE WHEN (orders) IS NULL OR (orders) = 0 OR (10000 * (coalesce(fo.n, 0))) IS NULL THEN NULL ELSE sign(CAST(10000 * (coalesce(fo.n, 0)) AS HUGEINT)) * sign(CAST(orders AS HUGEINT)) * ((2 * abs(CAST(10000 * (coalesce(fo.n, 0)) AS HUGEINT)) + abs(CAST(orders AS HUGEINT))) // (2 * abs(CAST(orders AS HUGEINT)))) / 100.0 END) AS first_orders_share,
    (CASE WHEN (orders) IS NULL OR (orders) = 0 OR (10000 * (nuo)) IS NULL THEN NULL ELSE sign(CAST(10000 * (nuo) AS HUGEINT)) * sign(CAST(orders AS HUGEINT)) * ((2 * abs(CAST(10000 * (nuo) AS HUGEINT)) + abs(CAST(orders AS HUGEINT))) // (2 * abs(CAST(orders AS HUGEINT)))) / 100.0 END) AS new_users_orders_share FROM d LEFT JOIN fo USING (date) ORDER BY date
