WITH p AS (SELECT user_id, order_id, min(time) AS t FROM user_actions WHERE action = 'create_order'
      AND order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order') GROUP BY user_id, order_id),
g AS (SELECT t, lag(t) OVER (PARTITION BY user_id ORDER BY t, order_id) AS b FROM p),
d AS (SELECT CAST(t AS DATE) AS date, date_diff('microsecond', b, t) / 86400e6 AS d FROM g WHERE b IS NOT NULL)
SELECT date, count(*) AS intervals, quantile_disc(d, 0.25) AS p25_days, quantile_disc(d, 0.5) AS p50_days,
       quantile_disc(d, 0.75) AS p75_days, quantile_disc(d, 0.9) AS p90_days FROM d GROUP BY date
