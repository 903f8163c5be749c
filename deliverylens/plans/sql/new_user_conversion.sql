WITH cancelled AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'),
lc AS (SELECT user_id, order_id, time, CAST(time AS DATE) AS date FROM user_actions WHERE action = 'create_order' AND order_id NOT IN (SELECT order_id FROM cancelled)),
fod AS (SELECT user_id, min(date) AS first_order_date FROM lc GROUP BY user_id),
ufirst AS (SELECT user_id, CAST(min(time) AS DATE) AS first_date FROM user_actions GROUP BY user_id)
, c AS (SELECT f.first_date AS cohort_date, count(*) AS users, count(o.first_order_date) AS payers,
    count(*) FILTER (WHERE o.first_order_date = f.first_date) AS same_day FROM ufirst f LEFT JOIN fod o USING (user_id) GROUP BY 1)
SELECT cohort_date, users, payers, same_day AS same_day_payers, (CASE WHEN (users) IS NULL OR (users) = 0 OR (10000 * (payers)) IS NULL THEN NULL ELSE sign(CAST(10000 * (payers) AS HUGEINT)) * sign(CAST(users AS HUGEINT)) * ((2 * abs(CAST(10000 * (payers) AS HUGEINT)) + abs(CAST(users AS HUGEINT))) // (2 * abs(CAST(users AS HUGEINT)))) / 100.0 END) AS conversion FROM c ORDER BY cohort_date
