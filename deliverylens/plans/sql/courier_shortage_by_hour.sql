WITH co AS (SELECT courier_id, order_id, min(time) FILTER (action = 'accept_order') AS a, min(time) FILTER (action = 'deliver_order') AS d
    FROM courier_actions GROUP BY ALL),
trips AS (SELECT * FROM co WHERE a < d),
o AS (SELECT order_id, min(creation_time) AS t FROM delivery_orders GROUP BY order_id),
acc AS (SELECT order_id, min(a) AS a FROM co GROUP BY order_id),
created AS (SELECT date_trunc('hour', t) AS hour, count(*) AS orders,
        count(*) FILTER (o.order_id IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order')) AS canceled,
        avg(date_diff('microsecond', t, a) / 60e6) AS accept_minutes
    FROM o LEFT JOIN acc USING (order_id) GROUP BY 1),
th AS (SELECT courier_id, a, d, unnest(generate_series(date_trunc('hour', a), date_trunc('hour', d - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour FROM trips),
instants AS (SELECT DISTINCT hour, greatest(a, hour) AS t FROM th),
levels AS (SELECT i.hour, i.t, count(*) AS n FROM instants i JOIN th ON th.hour = i.hour AND th.a <= i.t AND th.d > i.t GROUP BY ALL),
fleet AS (SELECT hour, count(DISTINCT courier_id) AS couriers FROM th GROUP BY hour),
peaks AS (SELECT hour, max(n) AS peak_trips FROM levels GROUP BY hour)
SELECT hour, coalesce(orders, 0) AS orders, coalesce(canceled, 0) AS canceled,
    CASE WHEN orders > 0 THEN CAST((2 * 10000 * canceled + orders) // (2 * orders) AS DECIMAL(38, 2)) / 100 END AS cancel_rate,
    accept_minutes, coalesce(couriers, 0) AS couriers, coalesce(peak_trips, 0) AS peak_trips
FROM created FULL JOIN fleet USING (hour) LEFT JOIN peaks USING (hour)
