WITH cancelled AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'),
lc AS (SELECT user_id, order_id, time, CAST(time AS DATE) AS date FROM user_actions WHERE action = 'create_order' AND order_id NOT IN (SELECT order_id FROM cancelled)),
shares AS (SELECT date, count(*) AS users, count(*) FILTER (WHERE n = 1) AS single, count(*) FILTER (WHERE n > 1) AS several
    FROM (SELECT date, user_id, count(*) AS n FROM lc GROUP BY 1, 2) GROUP BY date)
SELECT date, (CASE WHEN (users) IS NULL OR (users) = 0 OR (10000 * (single)) IS NULL THEN NULL ELSE sign(CAST(10000 * (single) AS HUGEINT)) * sign(CAST(users AS HUGEINT)) * ((2 * abs(CAST(10000 * (single) AS HUGEINT)) + abs(CAST(users AS HUGEINT))) // (2 * abs(CAST(users AS HUGEINT)))) / 100.0 END) AS single_order_users_share, (CASE WHEN (users) IS NULL OR (users) = 0 OR (10000 * (several)) IS NULL THEN NULL ELSE sign(CAST(10000 * (several) AS HUGEINT)) * sign(CAST(users AS HUGEINT)) * ((2 * abs(CAST(10000 * (several) AS HUGEINT)) + abs(CAST(users AS HUGEINT))) // (2 * abs(CAST(users AS HUGEINT)))) / 100.0 END) AS several_orders_users_share FROM shares ORDER BY date
