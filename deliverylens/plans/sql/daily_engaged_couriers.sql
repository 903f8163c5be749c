WITH cancelled AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order')
SELECT CAST(time AS DATE) AS date, count(DISTINCT courier_id) AS couriers FROM courier_actions
WHERE action IN ('accept_order', 'deliver_order') AND order_id IN (SELECT order_id FROM delivery_orders)
  AND order_id NOT IN (SELECT order_id FROM cancelled) GROUP BY 1 ORDER BY 1
