WITH co AS (SELECT courier_id, order_id, min(time) FILTER (action = 'accept_order') AS a, min(time) FILTER (action = 'deliver_order') AS d
    FROM courier_actions WHERE action IN ('accept_order', 'deliver_order') GROUP BY ALL),
days AS (SELECT courier_id, CAST(a AS DATE) AS date FROM co WHERE a IS NOT NULL UNION SELECT courier_id, CAST(d AS DATE) FROM co WHERE d IS NOT NULL),
ends AS (SELECT DISTINCT courier_id, d FROM co WHERE d IS NOT NULL),
gaps AS (SELECT e.courier_id, e.d, min(co.a) AS a FROM ends e JOIN co ON co.courier_id = e.courier_id AND co.a >= e.d AND CAST(co.a AS DATE) = CAST(e.d AS DATE) GROUP BY ALL),
idle AS (SELECT courier_id, CAST(d AS DATE) AS date, date_diff('microsecond', d, a) / 60e6 AS m FROM gaps g
    WHERE NOT EXISTS (SELECT 1 FROM co x WHERE x.courier_id = g.courier_id AND ((x.d > g.d AND x.d <= g.a) OR (x.a < g.a AND x.d > g.d))))
SELECT courier_id, date, count(m) AS gaps, coalesce(sum(m), 0.0) AS idle_minutes, max(m) AS longest_minutes
FROM days LEFT JOIN idle USING (courier_id, date) GROUP BY courier_id, date
