WITH ufirst AS (SELECT user_id, CAST(min(time) AS DATE) AS first_date FROM user_actions GROUP BY user_id),
cfirst AS (SELECT courier_id, CAST(min(time) AS DATE) AS first_date FROM courier_actions GROUP BY courier_id)
, a AS (SELECT 'users' AS actor, first_date AS date, count(*) AS n FROM ufirst GROUP BY 2
    UNION ALL SELECT 'couriers', first_date, count(*) FROM cfirst GROUP BY 2),
g AS (SELECT actor, arg_min(n, date) AS f, arg_max(n, date) AS l, max(n) AS p FROM a GROUP BY actor)
SELECT actor, f AS first_arrivals, l AS last_arrivals, p AS peak_arrivals, (CASE WHEN (f) IS NULL OR (f) = 0 OR (10000 * (l - f)) IS NULL THEN NULL ELSE sign(CAST(10000 * (l - f) AS HUGEINT)) * sign(CAST(f AS HUGEINT)) * ((2 * abs(CAST(10000 * (l - f) AS HUGEINT)) + abs(CAST(f AS HUGEINT))) // (2 * abs(CAST(f AS HUGEINT)))) / 100.0 END) AS growth, (CASE WHEN (f) IS NULL OR (f) = 0 OR (10000 * (p - f)) IS NULL THEN NULL ELSE sign(CAST(10000 * (p - f) AS HUGEINT)) * sign(CAST(f AS HUGEINT)) * ((2 * abs(CAST(10000 * (p - f) AS HUGEINT)) + abs(CAST(f AS HUGEINT))) // (2 * abs(CAST(f AS HUGEINT)))) / 100.0 END) AS peak_growth FROM g
