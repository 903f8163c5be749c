WITH live AS (SELECT order_id, count(*) AS k FROM user_actions GROUP BY order_id HAVING count(*) FILTER (WHERE action = 'cancel_order') = 0)
SELECT order_id FROM live
