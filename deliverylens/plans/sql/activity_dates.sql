WITH days AS (SELECT DISTINCT CAST(time AS DATE) AS date FROM user_actions UNION SELECT DISTINCT CAST(time AS DATE) FROM courier_actions)
SELECT date FROM days ORDER BY date
