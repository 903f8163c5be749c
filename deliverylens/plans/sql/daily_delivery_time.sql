WITH cancelled AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order')
, o AS (SELECT DISTINCT order_id, creation_time FROM delivery_orders WHERE order_id NOT IN (SELECT order_id FROM cancelled)),
d AS (SELECT order_id, min(time) AS t FROM courier_actions WHERE action = 'deliver_order' GROUP BY 1),
m AS (SELECT CAST(o.creation_time AS DATE) AS date, CAST(epoch_us(d.t) - epoch_us(o.creation_time) AS DOUBLE) / 60000000.0 AS minutes FROM o JOIN d USING (order_id))
SELECT date, count(*) AS delivered_orders, avg(minutes) AS avg_minutes, max(minutes) AS max_minutes FROM m GROUP BY date ORDER BY date
