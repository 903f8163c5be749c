WITH cancelled AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'),
creates AS (SELECT user_id, CAST(time AS DATE) AS date FROM user_actions
    WHERE action = 'create_order' AND order_id NOT IN (SELECT order_id FROM cancelled)),
paying AS (SELECT date, count(DISTINCT user_id) AS n FROM creates GROUP BY date),
payers AS (SELECT date, count(*) AS n FROM (SELECT min(date) AS date FROM creates GROUP BY user_id) GROUP BY date),
trips AS (SELECT courier_id, order_id, action, CAST(time AS DATE) AS date FROM courier_actions WHERE action IN ('accept_order', 'deliver_order')),
active AS (SELECT date, count(DISTINCT courier_id) AS n FROM trips
    WHERE order_id IN (SELECT order_id FROM trips WHERE action = 'deliver_order') GROUP BY date),
engaged AS (SELECT date, count(DISTINCT courier_id) AS n FROM trips
    WHERE order_id IN (SELECT order_id FROM delivery_orders) AND order_id NOT IN (SELECT order_id FROM cancelled) GROUP BY date)
SELECT date, coalesce(paying.n, 0) AS paying_users, coalesce(active.n, 0) AS active_couriers,
    coalesce(engaged.n, 0) AS engaged_couriers, coalesce(payers.n, 0) AS new_payers
FROM paying FULL JOIN active USING (date) FULL JOIN engaged USING (date) FULL JOIN payers USING (date)
ORDER BY date
