SELECT DISTINCT courier_id, order_id, action, time FROM courier_actions
WHERE courier_id IS NOT NULL AND order_id IS NOT NULL AND action IS NOT NULL AND time IS NOT NULL AND action IN ('accept_order', 'deliver_order')
