SELECT DISTINCT order_id, creation_time, product_ids FROM delivery_orders WHERE order_id IS NOT NULL AND creation_time IS NOT NULL
