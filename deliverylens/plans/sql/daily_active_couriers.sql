WITH active AS (SELECT CAST(time AS DATE) AS date, count(DISTINCT courier_id) AS active_couriers FROM (
        SELECT courier_id, time FROM courier_actions WHERE action = 'deliver_order'
        UNION ALL SELECT courier_id, time FROM courier_actions WHERE action = 'accept_order'
            AND order_id IN (SELECT order_id FROM courier_actions WHERE action = 'deliver_order')) GROUP BY 1)
SELECT date, active_couriers FROM active ORDER BY date
