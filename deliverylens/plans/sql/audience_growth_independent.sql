WITH ufirst AS (SELECT user_id, CAST(min(time) AS DATE) AS first_date FROM user_actions GROUP BY user_id),
cfirst AS (SELECT courier_id, CAST(min(time) AS DATE) AS first_date FROM courier_actions GROUP BY courier_id),
days AS (SELECT DISTINCT CAST(time AS DATE) AS date FROM user_actions UNION SELECT DISTINCT CAST(time AS DATE) FROM courier_actions),
cum AS (SELECT date, coalesce(nu.n, 0) AS new_users, coalesce(nc.n, 0) AS new_couriers,
        sum(coalesce(nu.n, 0)) OVER (ORDER BY date) AS total_users, sum(coalesce(nc.n, 0)) OVER (ORDER BY date) AS total_couriers
    FROM days LEFT JOIN (SELECT first_date AS date, count(*) AS n FROM ufirst GROUP BY 1) nu USING (date)
              LEFT JOIN (SELECT first_date AS date, count(*) AS n FROM cfirst GROUP BY 1) nc USING (date))
SELECT date, new_users, new_couriers, total_users, total_couriers, (CAST(new_users AS DOUBLE) - CAST(lag(new_users) OVER (ORDER BY date) AS DOUBLE)) / CAST(nullif(lag(new_users) OVER (ORDER BY date), 0) AS DOUBLE) * 100 AS new_users_change, (CAST(new_couriers AS DOUBLE) - CAST(lag(new_couriers) OVER (ORDER BY date) AS DOUBLE)) / CAST(nullif(lag(new_couriers) OVER (ORDER BY date), 0) AS DOUBLE) * 100 AS new_couriers_change,
    (CAST(total_users AS DOUBLE) - CAST(lag(total_users) OVER (ORDER BY date) AS DOUBLE)) / CAST(nullif(lag(total_users) OVER (ORDER BY date), 0) AS DOUBLE) * 100 AS total_users_growth, (CAST(total_couriers AS DOUBLE) - CAST(lag(total_couriers) OVER (ORDER BY date) AS DOUBLE)) / CAST(nullif(lag(total_couriers) OVER (ORDER BY date), 0) AS DOUBLE) * 100 AS total_couriers_growth FROM cum ORDER BY date
