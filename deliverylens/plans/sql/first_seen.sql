WITH ufirst AS (SELECT user_id, CAST(min(time) AS DATE) AS first_date FROM user_actions GROUP BY user_id),
cfirst AS (SELECT courier_id, CAST(min(time) AS DATE) AS first_date FROM courier_actions GROUP BY courier_id)
SELECT 'user' AS actor, user_id AS id, first_date FROM ufirst UNION ALL SELECT 'courier', courier_id, first_date FROM cfirst
