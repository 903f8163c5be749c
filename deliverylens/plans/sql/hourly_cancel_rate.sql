WITH cancelled AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'),
status AS (SELECT o.order_id, o.creation_time,
        o.order_id IN (SELECT order_id FROM cancelled) AS is_cancelled,
        o.order_id NOT IN (SELECT order_id FROM cancelled) AND o.order_id IN (SELECT order_id FROM courier_actions WHERE action = 'deliver_order') AS is_delivered
    FROM (SELECT order_id, min(creation_time) AS creation_time FROM delivery_orders GROUP BY order_id) o)
, h AS (SELECT hour(creation_time) AS hour, count(*) FILTER (WHERE is_delivered) AS delivered,
    count(*) FILTER (WHERE is_cancelled) AS canceled, count(*) AS n FROM status GROUP BY 1)
SELECT hour, delivered, canceled, (CASE WHEN (n) IS NULL OR (n) = 0 OR (10000 * (canceled)) IS NULL THEN NULL ELSE sign(CAST(10000 * (canceled) AS HUGEINT)) * sign(CAST(n AS HUGEINT)) * ((2 * abs(CAST(10000 * (canceled) AS HUGEINT)) + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) / 100.0 END) AS cancel_rate FROM h ORDER BY hour
