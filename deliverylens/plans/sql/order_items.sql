WITH live AS (SELECT order_id, count(*) AS k FROM user_actions GROUP BY order_id HAVING count(*) FILTER (WHERE action = 'cancel_order') = 0),
units AS (SELECT o.order_id, CAST(o.creation_time AS DATE) AS date, u.pid AS product_id FROM delivery_orders o, unnest(o.product_ids) AS u(pid))
SELECT u.order_id, u.date, p.product_id, p.name, p.price FROM units u JOIN products p USING (product_id) WHERE u.order_id IN (SELECT order_id FROM live)
