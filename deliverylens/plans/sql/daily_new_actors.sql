WITH ufirst AS (SELECT user_id, CAST(min(time) AS DATE) AS first_date FROM user_actions GROUP BY user_id),
cfirst AS (SELECT courier_id, CAST(min(time) AS DATE) AS first_date FROM courier_actions GROUP BY courier_id)
SELECT 'user' AS actor, first_date AS date, count(*) AS new_actors FROM ufirst GROUP BY 2 UNION ALL SELECT 'courier', first_date, count(*) FROM cfirst GROUP BY 2
