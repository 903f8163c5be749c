WITH live AS (SELECT order_id FROM user_actions GROUP BY order_id HAVING count(*) FILTER (WHERE action = 'cancel_order') = 0),
cl AS (SELECT courier_id, order_id, action, time FROM courier_actions
       WHERE action IN ('accept_order', 'deliver_order') AND order_id IN (SELECT order_id FROM live)),
counts AS (SELECT CAST(time AS DATE) AS date, courier_id,
                  count(DISTINCT order_id) FILTER (WHERE action = 'accept_order') AS accepted,
                  count(DISTINCT order_id) FILTER (WHERE action = 'deliver_order') AS delivered
           FROM cl GROUP BY 1, 2),
spans AS (SELECT courier_id, order_id, min(time) FILTER (WHERE action = 'accept_order') AS a,
                 min(time) FILTER (WHERE action = 'deliver_order') AS d FROM cl GROUP BY 1, 2),
minutes AS (SELECT CAST(d AS DATE) AS date, courier_id,
                   avg(CAST(epoch_us(d) - epoch_us(a) AS DOUBLE) / 60000000.0) AS avg_accept_to_deliver_minutes
            FROM spans WHERE a IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2)
SELECT date, courier_id, accepted, delivered, avg_accept_to_deliver_minutes
FROM counts LEFT JOIN minutes USING (date, courier_id)
