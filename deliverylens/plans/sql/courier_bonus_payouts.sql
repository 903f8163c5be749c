WITH live AS (SELECT order_id, count(*) AS k FROM user_actions GROUP BY order_id HAVING count(*) FILTER (WHERE action = 'cancel_order') = 0),
cl AS (SELECT courier_id, order_id, action, CAST(time AS DATE) AS date FROM courier_actions WHERE order_id IN (SELECT order_id FROM live)),
cd AS (SELECT date, courier_id, count(DISTINCT order_id) FILTER (WHERE action = 'deliver_order') AS d FROM cl GROUP BY date, courier_id)
SELECT date, courier_id, d AS delivered, CASE WHEN month(date) < 9 THEN 400 ELSE 500 END AS bonus FROM cd WHERE d >= 5
