WITH RECURSIVE o AS (SELECT order_id, min(time) FILTER (action = 'accept_order') AS s, min(time) FILTER (action = 'deliver_order') AS e
    FROM courier_actions GROUP BY order_id),
t AS (SELECT CAST(s AS DATE) AS date, order_id, s, e, row_number() OVER (PARTITION BY CAST(s AS DATE) ORDER BY s, order_id) AS n,
    row_number() OVER (PARTITION BY CAST(s AS DATE) ORDER BY e, order_id) AS m FROM o WHERE s < e),
c AS (SELECT date, time, sum(change) AS change FROM (SELECT date, s AS time, 1 AS change FROM t UNION ALL SELECT date, e, -1 FROM t) GROUP BY ALL),
k AS (SELECT date, max(n) AS couriers FROM (SELECT date, sum(change) OVER (PARTITION BY date ORDER BY time) AS n FROM c) GROUP BY date),
q AS (SELECT t.*, CAST(couriers AS BIGINT) AS couriers FROM t JOIN k USING (date)),
-- The courier who ends the m-th trip to end rejoins the line behind the first ones and the m - 1 before.
p AS (SELECT date, n, m, couriers, n AS courier FROM q WHERE n <= couriers
    UNION ALL SELECT q.date, q.n, q.m, q.couriers, p.courier FROM p JOIN q ON q.date = p.date AND q.n = p.m + p.couriers)
SELECT q.date, order_id, s AS start_time, e AS end_time, courier, q.couriers FROM q JOIN p USING (date, n)
