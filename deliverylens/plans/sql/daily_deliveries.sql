WITH live AS (SELECT order_id, count(*) AS k FROM user_actions GROUP BY order_id HAVING count(*) FILTER (WHERE action = 'cancel_order') = 0),
cl AS (SELECT courier_id, order_id, action, CAST(time AS DATE) AS date FROM courier_actions WHERE order_id IN (SELECT order_id FROM live)),
deliv AS (SELECT date, count(DISTINCT order_id) FILTER (WHERE action = 'deliver_order') AS d FROM cl GROUP BY date)
SELECT date, d AS delivered FROM deliv ORDER BY date
