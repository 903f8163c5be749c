WITH cancelled AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'),
lc AS (SELECT user_id, order_id, time, CAST(time AS DATE) AS date FROM user_actions WHERE action = 'create_order' AND order_id NOT IN (SELECT order_id FROM cancelled)),
paying AS (SELECT date, count(DISTINCT user_id) AS paying_users FROM lc GROUP BY date),
active AS (SELECT CAST(time AS DATE) AS date, count(DISTINCT courier_id) AS active_couriers FROM (
        SELECT courier_id, time FROM courier_actions WHERE action = 'deliver_order'
        UNION ALL SELECT courier_id, time FROM courier_actions WHERE action = 'accept_order'
            AND order_id IN (SELECT order_id FROM courier_actions WHERE action = 'deliver_order')) GROUP BY 1),
ufirst AS (SELECT user_id, CAST(min(time) AS DATE) AS first_date FROM user_actions GROUP BY user_id),
cfirst AS (SELECT courier_id, CAST(min(time) AS DATE) AS first_date FROM courier_actions GROUP BY courier_id),
days AS (SELECT DISTINCT CAST(time AS DATE) AS date FROM user_actions UNION SELECT DISTINCT CAST(time AS DATE) FROM courier_actions),
cum AS (SELECT date, coalesce(nu.n, 0) AS new_users, coalesce(nc.n, 0) AS new_couriers,
        sum(coalesce(nu.n, 0)) OVER (ORDER BY date) AS total_users, sum(coalesce(nc.n, 0)) OVER (ORDER BY date) AS total_couriers
    FROM days LEFT JOIN (SELECT first_date AS date, count(*) AS n FROM ufirst GROUP BY 1) nu USING (date)
              LEFT JOIN (SELECT first_date AS date, count(*) AS n FROM cfirst GROUP BY 1) nc USING (date))
SELECT date, (CASE WHEN (active_couriers) IS NULL OR (active_couriers) = 0 OR (100 * paying_users) IS NULL THEN NULL ELSE sign(CAST(100 * paying_users AS HUGEINT)) * sign(CAST(active_couriers AS HUGEINT)) * ((2 * abs(CAST(100 * paying_users AS HUGEINT)) + abs(CAST(active_couriers AS HUGEINT))) // (2 * abs(CAST(active_couriers AS HUGEINT)))) / 100.0 END) AS ratio
FROM cum LEFT JOIN paying USING (date) LEFT JOIN active USING (date) ORDER BY date
