WITH live AS (SELECT order_id, count(*) AS k FROM user_actions GROUP BY order_id HAVING count(*) FILTER (WHERE action = 'cancel_order') = 0),
created AS (SELECT CAST(creation_time AS DATE) AS date, count(DISTINCT order_id) AS n FROM delivery_orders WHERE order_id IN (SELECT order_id FROM live) GROUP BY 1)
SELECT date, n AS orders FROM created ORDER BY date
