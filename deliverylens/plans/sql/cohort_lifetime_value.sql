WITH f AS (SELECT user_id, CAST(min(time) AS DATE) AS cohort_date FROM user_actions GROUP BY user_id),
lc AS (SELECT user_id, order_id, CAST(min(time) AS DATE) AS date FROM user_actions WHERE action = 'create_order'
    AND order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order') GROUP BY ALL),
od AS (SELECT DISTINCT order_id, product_ids FROM delivery_orders),
ov AS (SELECT order_id, sum(price) AS v FROM (SELECT order_id, unnest(product_ids) AS product_id FROM od) JOIN products USING (product_id) GROUP BY order_id),
spent AS (SELECT cohort_date, date, sum(v) AS v FROM lc JOIN f USING (user_id) JOIN ov USING (order_id) GROUP BY ALL),
ages AS (SELECT cohort_date, count(*) AS users, unnest(range(0, 1 + date_diff('day', cohort_date,
    (SELECT CAST(max(time) AS DATE) FROM user_actions WHERE action = 'create_order')))) AS day_offset FROM f GROUP BY cohort_date),
r AS (SELECT a.cohort_date, day_offset, users, coalesce(sum(v), 0) AS revenue FROM ages a
    LEFT JOIN spent s ON s.cohort_date = a.cohort_date AND date_diff('day', a.cohort_date, s.date) <= day_offset GROUP BY ALL)
SELECT cohort_date, day_offset, users, revenue,
    ((2 * CAST(revenue * 100 AS BIGINT) + users) // (2 * users)) / 100.0 AS lifetime_value FROM r
