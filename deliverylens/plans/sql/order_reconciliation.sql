WITH ids AS (SELECT order_id FROM user_actions UNION SELECT order_id FROM courier_actions UNION SELECT order_id FROM delivery_orders),
o AS (SELECT order_id, min(creation_time) AS creation_time, any_value(product_ids) AS basket, count(*) AS n FROM delivery_orders GROUP BY order_id),
u AS (SELECT order_id, count(*) AS n, count(*) FILTER (action = 'create_order') AS creates, min(time) FILTER (action = 'cancel_order') AS cancel FROM user_actions GROUP BY order_id),
c AS (SELECT order_id, count(*) FILTER (action = 'accept_order') AS accepts, min(time) FILTER (action = 'deliver_order') AS deliver FROM courier_actions GROUP BY order_id),
unpriced AS (SELECT DISTINCT order_id FROM (SELECT order_id, unnest(basket) AS pid FROM o) e
    WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = e.pid AND p.price IS NOT NULL)),
j AS (SELECT ids.order_id, o.n AS copies, basket, CAST(creation_time AS DATE) AS date, coalesce(u.n, 0) AS user_rows, coalesce(creates, 0) AS creates, cancel, coalesce(accepts, 0) AS accepts, deliver
    FROM ids LEFT JOIN o USING (order_id) LEFT JOIN u USING (order_id) LEFT JOIN c USING (order_id))
SELECT order_id, 'missing_order' AS fault, date FROM j WHERE copies IS NULL
UNION ALL SELECT order_id, 'no_buyer', date FROM j WHERE copies IS NOT NULL AND creates = 0
UNION ALL SELECT order_id, 'empty_basket', date FROM j WHERE copies IS NOT NULL AND (basket IS NULL OR len(basket) = 0)
UNION ALL SELECT order_id, 'unpriced_item', date FROM j WHERE order_id IN (SELECT order_id FROM unpriced)
UNION ALL SELECT order_id, 'counted_again', date FROM j WHERE copies IS NOT NULL AND cancel IS NULL AND user_rows * copies > 1
UNION ALL SELECT order_id, 'unaccepted_delivery', date FROM j WHERE deliver IS NOT NULL AND accepts = 0
UNION ALL SELECT order_id, 'canceled_after_delivery', date FROM j WHERE deliver < cancel
