WITH hours AS (SELECT unnest(generate_series(date_trunc('day', min(creation_time)), date_trunc('day', max(creation_time)) + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS hour
    FROM delivery_orders),
events AS (SELECT DISTINCT 'orders' AS metric, date_trunc('hour', creation_time) AS hour, order_id AS id FROM delivery_orders
    UNION SELECT 'cancels', date_trunc('hour', time), order_id FROM user_actions WHERE action = 'cancel_order'
    UNION SELECT 'deliveries', date_trunc('hour', time), order_id FROM courier_actions WHERE action = 'deliver_order'
    UNION SELECT 'couriers', date_trunc('hour', time), courier_id FROM courier_actions WHERE action IN ('accept_order', 'deliver_order')),
counts AS (SELECT h.hour, m.metric, count(e.id) AS value FROM hours h CROSS JOIN (SELECT unnest(['orders', 'cancels', 'deliveries', 'couriers']) AS metric) m
    LEFT JOIN events e ON e.hour = h.hour AND e.metric = m.metric GROUP BY ALL),
totals AS (SELECT *, CASE WHEN count(*) OVER w = 24 THEN sum(value) OVER w END AS total FROM counts
    WINDOW w AS (PARTITION BY metric ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)),
shares AS (SELECT *, CASE WHEN total > 0 THEN value / CAST(total AS DOUBLE) END AS share FROM totals),
usual AS (SELECT x.hour, x.metric, x.value, x.total, list_sort(list(y.share)) AS s FROM shares x JOIN shares y
    ON y.metric = x.metric AND y.share IS NOT NULL AND y.hour < x.hour AND y.hour >= x.hour - INTERVAL 7 DAY AND hour(y.hour) = hour(x.hour)
    WHERE x.share IS NOT NULL GROUP BY ALL HAVING count(*) = 7),
bounds AS (SELECT *, round((s[2] - 1.5 * (s[6] - s[2])) * total, 6) AS low, round((s[6] + 1.5 * (s[6] - s[2])) * total, 6) AS high FROM usual)
SELECT CAST(hour AS TIMESTAMP) AS hour, metric, value, low, high,
    CASE WHEN value < low - 1e-6 THEN 'low' WHEN value > high + 1e-6 THEN 'high' ELSE 'none' END AS alert
FROM bounds ORDER BY hour, metric
