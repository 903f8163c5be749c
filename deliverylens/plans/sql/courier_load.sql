WITH cancelled AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order')
, lr AS (SELECT * FROM delivery_orders WHERE order_id NOT IN (SELECT order_id FROM cancelled)),
u AS (SELECT CAST(time AS DATE) AS date, count(DISTINCT user_id) AS users FROM user_actions WHERE order_id IN (SELECT order_id FROM lr) GROUP BY 1),
c AS (SELECT CAST(time AS DATE) AS date, count(DISTINCT courier_id) AS couriers FROM courier_actions
      WHERE action IN ('accept_order', 'deliver_order') AND order_id IN (SELECT order_id FROM lr) GROUP BY 1),
o AS (SELECT CAST(a.creation_time AS DATE) AS date, count(*) AS orders FROM delivery_orders a JOIN lr b USING (order_id) GROUP BY 1)
SELECT date, (CASE WHEN (couriers) IS NULL OR (couriers) = 0 OR (100 * users) IS NULL THEN NULL ELSE sign(CAST(100 * users AS HUGEINT)) * sign(CAST(couriers AS HUGEINT)) * ((2 * abs(CAST(100 * users AS HUGEINT)) + abs(CAST(couriers AS HUGEINT))) // (2 * abs(CAST(couriers AS HUGEINT)))) / 100.0 END) AS users_per_courier, (CASE WHEN (couriers) IS NULL OR (couriers) = 0 OR (100 * orders) IS NULL THEN NULL ELSE sign(CAST(100 * orders AS HUGEINT)) * sign(CAST(couriers AS HUGEINT)) * ((2 * abs(CAST(100 * orders AS HUGEINT)) + abs(CAST(couriers AS HUGEINT))) // (2 * abs(CAST(couriers AS HUGEINT)))) / 100.0 END) AS orders_per_courier
FROM u JOIN c USING (date) JOIN o USING (date) ORDER BY date
