WITH c AS (SELECT order_id, min(time) AS cancel_time FROM user_actions WHERE action = 'cancel_order' GROUP BY order_id),
k AS (SELECT order_id, min(time) AS taken FROM courier_actions WHERE action IN ('accept_order', 'deliver_order') GROUP BY order_id),
o AS (SELECT DISTINCT order_id, creation_time FROM delivery_orders),
l AS (SELECT CAST(creation_time AS DATE) AS date,
      CASE WHEN taken <= cancel_time THEN 'after_accept' ELSE 'before_accept' END AS stage,
      date_diff('microsecond', creation_time, cancel_time) / 60e6 AS m FROM o JOIN c USING (order_id) LEFT JOIN k USING (order_id))
SELECT date, stage, count(*) AS canceled, quantile_disc(m, 0.5) AS p50_minutes, quantile_disc(m, 0.9) AS p90_minutes,
       quantile_disc(m, 0.99) AS p99_minutes, max(m) AS max_minutes FROM l GROUP BY date, stage
