WITH live AS (SELECT order_id, count(*) AS k FROM user_actions GROUP BY order_id HAVING count(*) FILTER (WHERE action = 'cancel_order') = 0),
created AS (SELECT CAST(creation_time AS DATE) AS date, count(DISTINCT order_id) AS n FROM delivery_orders WHERE order_id IN (SELECT order_id FROM live) GROUP BY 1),
cl AS (SELECT courier_id, order_id, action, CAST(time AS DATE) AS date FROM courier_actions WHERE order_id IN (SELECT order_id FROM live)),
deliv AS (SELECT date, count(DISTINCT order_id) FILTER (WHERE action = 'deliver_order') AS d FROM cl GROUP BY date),
cd AS (SELECT date, courier_id, count(DISTINCT order_id) FILTER (WHERE action = 'deliver_order') AS d FROM cl GROUP BY date, courier_id),
bonus AS (SELECT date, count(*) FILTER (WHERE d >= 5) AS b FROM cd GROUP BY date),
costs AS (SELECT c.date, 100 * (CASE WHEN month(c.date) < 9 THEN 120000 + 140 * c.n + 150 * dv.d + 400 * bo.b
                                   ELSE 150000 + 115 * c.n + 150 * dv.d + 500 * bo.b END) AS costs_c
    FROM created c LEFT JOIN deliv dv USING (date) LEFT JOIN bonus bo USING (date))
SELECT date, ((costs_c) / 100.0) AS costs FROM costs ORDER BY date
