WITH lc AS (SELECT user_id, order_id, max(time) AS t FROM user_actions WHERE action = 'create_order'
    AND order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order') GROUP BY ALL),
od AS (SELECT DISTINCT order_id, product_ids FROM delivery_orders),
ov AS (SELECT order_id, sum(price) AS v FROM (SELECT order_id, unnest(product_ids) AS product_id FROM od) JOIN products USING (product_id) GROUP BY order_id),
b AS (SELECT user_id, CAST(max(t) AS DATE) AS last_order_date, count(*) AS orders, coalesce(sum(v), 0) AS revenue FROM lc LEFT JOIN ov USING (order_id) GROUP BY user_id)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS recency,
    1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency,
    1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS monetary FROM b
