WITH cancelled AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'),
lc AS (SELECT user_id, order_id, time, CAST(time AS DATE) AS date FROM user_actions WHERE action = 'create_order' AND order_id NOT IN (SELECT order_id FROM cancelled)),
fod AS (SELECT user_id, min(date) AS first_order_date FROM lc GROUP BY user_id)
, d AS (SELECT l.date, l.n, coalesce(p.np, 0) AS np FROM (SELECT date, count(*) AS n FROM lc GROUP BY 1) l
    LEFT JOIN (SELECT first_order_date AS date, count(*) AS np FROM fod GROUP BY 1) p USING (date))
SELECT date, (CASE WHEN (sum(np) OVER w) IS NULL OR (sum(np) OVER w) = 0 OR (100 * sum(n) OVER w) IS NULL THEN NULL ELSE sign(CAST(100 * sum(n) OVER w AS HUGEINT)) * sign(CAST(sum(np) OVER w AS HUGEINT)) * ((2 * abs(CAST(100 * sum(n) OVER w AS HUGEINT)) + abs(CAST(sum(np) OVER w AS HUGEINT))) // (2 * abs(CAST(sum(np) OVER w AS HUGEINT)))) / 100.0 END) AS orders_per_payer FROM d WINDOW w AS (ORDER BY date) ORDER BY date
