WITH cancelled AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'),
lc AS (SELECT user_id, order_id, time, CAST(time AS DATE) AS date FROM user_actions WHERE action = 'create_order' AND order_id NOT IN (SELECT order_id FROM cancelled)),
fod AS (SELECT user_id, min(date) AS first_order_date FROM lc GROUP BY user_id),
ufirst AS (SELECT user_id, CAST(min(time) AS DATE) AS first_date FROM user_actions GROUP BY user_id)
SELECT l.date, l.user_id, l.order_id, f.first_date, o.first_order_date FROM lc l JOIN ufirst f USING (user_id) JOIN fod o USING (user_id)
