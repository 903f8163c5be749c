WITH pairs AS (SELECT DISTINCT CAST(u.time AS DATE) AS date, u.user_id, c.courier_id FROM user_actions u JOIN courier_actions c ON u.time = c.time),
uf AS (SELECT user_id, min(date) AS d FROM pairs GROUP BY 1), cf AS (SELECT courier_id, min(date) AS d FROM pairs GROUP BY 1),
cum AS (SELECT date, coalesce(nu.n, 0) AS new_users, coalesce(nc.n, 0) AS new_couriers,
        sum(coalesce(nu.n, 0)) OVER (ORDER BY date) AS total_users, sum(coalesce(nc.n, 0)) OVER (ORDER BY date) AS total_couriers
    FROM (SELECT DISTINCT date FROM pairs) LEFT JOIN (SELECT d AS date, count(*) AS n FROM uf GROUP BY 1) nu USING (date)
    LEFT JOIN (SELECT d AS date, count(*) AS n FROM cf GROUP BY 1) nc USING (date))
SELECT date, new_users, new_couriers, total_users, total_couriers, (CAST(new_users AS DOUBLE) - CAST(lag(new_users) OVER (ORDER BY date) AS DOUBLE)) / CAST(nullif(lag(new_users) OVER (ORDER BY date), 0) AS DOUBLE) * 100 AS new_users_change, (CAST(new_couriers AS DOUBLE) - CAST(lag(new_couriers) OVER (ORDER BY date) AS DOUBLE)) / CAST(nullif(lag(new_couriers) OVER (ORDER BY date), 0) AS DOUBLE) * 100 AS new_couriers_change,
    (CAST(total_users AS DOUBLE) - CAST(lag(total_users) OVER (ORDER BY date) AS DOUBLE)) / CAST(nullif(lag(total_users) OVER (ORDER BY date), 0) AS DOUBLE) * 100 AS total_users_growth, (CAST(total_couriers AS DOUBLE) - CAST(lag(total_couriers) OVER (ORDER BY date) AS DOUBLE)) / CAST(nullif(lag(total_couriers) OVER (ORDER BY date), 0) AS DOUBLE) * 100 AS total_couriers_growth FROM cum ORDER BY date
