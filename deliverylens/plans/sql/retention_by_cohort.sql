WITH cancelled AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'),
lc AS (SELECT user_id, order_id, time, CAST(time AS DATE) AS date FROM user_actions WHERE action = 'create_order' AND order_id NOT IN (SELECT order_id FROM cancelled)),
ufirst AS (SELECT user_id, CAST(min(time) AS DATE) AS first_date FROM user_actions GROUP BY user_id)
, s AS (SELECT first_date AS cohort_date, count(*) AS size FROM ufirst GROUP BY 1),
r AS (SELECT f.first_date AS cohort_date, CAST(date_diff('day', f.first_date, l.date) AS INTEGER) AS day_offset, count(DISTINCT l.user_id) AS retained
    FROM lc l JOIN ufirst f USING (user_id) GROUP BY 1, 2)
SELECT cohort_date, day_offset, size AS cohort_size, retained AS retained_users, (CASE WHEN (size) IS NULL OR (size) = 0 OR (10000 * (retained)) IS NULL THEN NULL ELSE sign(CAST(10000 * (retained) AS HUGEINT)) * sign(CAST(size AS HUGEINT)) * ((2 * abs(CAST(10000 * (retained) AS HUGEINT)) + abs(CAST(size AS HUGEINT))) // (2 * abs(CAST(size AS HUGEINT)))) / 100.0 END) AS retention FROM r JOIN s USING (cohort_date)
