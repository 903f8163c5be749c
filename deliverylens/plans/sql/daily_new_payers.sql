WITH cancelled AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'),
lc AS (SELECT user_id, order_id, time, CAST(time AS DATE) AS date FROM user_actions WHERE action = 'create_order' AND order_id NOT IN (SELECT order_id FROM cancelled)),
fod AS (SELECT user_id, min(date) AS first_order_date FROM lc GROUP BY user_id)
SELECT first_order_date AS date, count(*) AS new_payers FROM fod GROUP BY 1 ORDER BY 1
