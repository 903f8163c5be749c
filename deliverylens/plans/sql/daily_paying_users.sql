WITH cancelled AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'),
lc AS (SELECT user_id, order_id, time, CAST(time AS DATE) AS date FROM user_actions WHERE action = 'create_order' AND order_id NOT IN (SELECT order_id FROM cancelled)),
paying AS (SELECT date, count(DISTINCT user_id) AS paying_users FROM lc GROUP BY date)
SELECT date, paying_users FROM paying ORDER BY date
