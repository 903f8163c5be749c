-- The IN list holds the 41 staple product names taxed at the reduced 10% VAT rate; all others pay 20%.
WITH live AS (SELECT order_id, count(*) AS k FROM user_actions GROUP BY order_id HAVING count(*) FILTER (WHERE action = 'cancel_order') = 0),
cancelled AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'),
ppv AS (SELECT product_id, name, price, c, r,
        CASE WHEN c IS NULL THEN NULL ELSE sign(c) * ((2 * abs(c) * r + (100 + r)) // (2 * (100 + r))) END AS vat_c
    FROM (SELECT product_id, name, price, CAST(price * 100 AS BIGINT) AS c,
                 CASE WHEN name IN ('ананас', 'апельсины', 'арбуз', 'баранина', 'батон', 'бублики', 'вафли', 'виноград', 'говядина', 'горох', 'гречка', 'груши', 'йогурт', 'курица', 'лаваш', 'лепешка', 'макароны', 'мандарины', 'масло кунжутное', 'масло льняное', 'масло оливковое', 'масло подсолнечное', 'молоко', 'мука', 'овсянка', 'рис', 'рыба вяленая', 'рыба копченая', 'сахар', 'свинина', 'сгущенка', 'семечки', 'сливки', 'сметана', 'соль', 'сосиски', 'сухарики', 'сушки', 'хлеб', 'шпроты', 'яблоки') THEN 10 ELSE 20 END AS r FROM products)),
units AS (SELECT o.order_id, CAST(o.creation_time AS DATE) AS date, u.pid AS product_id FROM delivery_orders o, unnest(o.product_ids) AS u(pid)),
sales AS (SELECT u.date, sum(p.c * l.k) AS rev_c, sum(p.vat_c * l.k) AS tax_c, count(DISTINCT u.order_id) AS priced FROM units u JOIN ppv p USING (product_id) JOIN live l USING (order_id) GROUP BY u.date),
lc AS (SELECT user_id, order_id, time, CAST(time AS DATE) AS date FROM user_actions WHERE action = 'create_order' AND order_id NOT IN (SELECT order_id FROM cancelled)),
paying AS (SELECT date, count(DISTINCT user_id) AS paying_users FROM lc GROUP BY date)
, au AS (SELECT CAST(time AS DATE) AS date, count(DISTINCT user_id) AS active_users FROM user_actions GROUP BY 1),
arpu AS (SELECT date, rev_c, active_users, paying_users, (CASE WHEN (active_users) IS NULL OR (active_users) = 0 OR (rev_c) IS NULL THEN NULL ELSE sign(CAST(rev_c AS HUGEINT)) * sign(CAST(active_users AS HUGEINT)) * ((2 * abs(CAST(rev_c AS HUGEINT)) + abs(CAST(active_users AS HUGEINT))) // (2 * abs(CAST(active_users AS HUGEINT)))) / 100.0 END) AS arpu, (CASE WHEN (paying_users) IS NULL OR (paying_users) = 0 OR (rev_c) IS NULL THEN NULL ELSE sign(CAST(rev_c AS HUGEINT)) * sign(CAST(paying_users AS HUGEINT)) * ((2 * abs(CAST(rev_c AS HUGEINT)) + abs(CAST(paying_users AS HUGEINT))) // (2 * abs(CAST(paying_users AS HUGEINT)))) / 100.0 END) AS arppu,
    (CASE WHEN (priced) IS NULL OR (priced) = 0 OR (rev_c) IS NULL THEN NULL ELSE sign(CAST(rev_c AS HUGEINT)) * sign(CAST(priced AS HUGEINT)) * ((2 * abs(CAST(rev_c AS HUGEINT)) + abs(CAST(priced AS HUGEINT))) // (2 * abs(CAST(priced AS HUGEINT)))) / 100.0 END) AS aov FROM sales LEFT JOIN au USING (date) LEFT JOIN paying USING (date))
, ufirst AS (SELECT user_id, CAST(min(time) AS DATE) AS first_date FROM user_actions GROUP BY user_id),
cfirst AS (SELECT courier_id, CAST(min(time) AS DATE) AS first_date FROM courier_actions GROUP BY courier_id),
days AS (SELECT DISTINCT CAST(time AS DATE) AS date FROM user_actions UNION SELECT DISTINCT CAST(time AS DATE) FROM courier_actions),
cum AS (SELECT date, coalesce(nu.n, 0) AS new_users, coalesce(nc.n, 0) AS new_couriers,
        sum(coalesce(nu.n, 0)) OVER (ORDER BY date) AS total_users, sum(coalesce(nc.n, 0)) OVER (ORDER BY date) AS total_couriers
    FROM days LEFT JOIN (SELECT first_date AS date, count(*) AS n FROM ufirst GROUP BY 1) nu USING (date)
              LEFT JOIN (SELECT first_date AS date, count(*) AS n FROM cfirst GROUP BY 1) nc USING (date)),
active AS (SELECT CAST(time AS DATE) AS date, count(DISTINCT courier_id) AS active_couriers FROM (
        SELECT courier_id, time FROM courier_actions WHERE action = 'deliver_order'
        UNION ALL SELECT courier_id, time FROM courier_actions WHERE action = 'accept_order'
            AND order_id IN (SELECT order_id FROM courier_actions WHERE action = 'deliver_order')) GROUP BY 1),
status AS (SELECT o.order_id, o.creation_time,
        o.order_id IN (SELECT order_id FROM cancelled) AS is_cancelled,
        o.order_id NOT IN (SELECT order_id FROM cancelled) AND o.order_id IN (SELECT order_id FROM courier_actions WHERE action = 'deliver_order') AS is_delivered
    FROM (SELECT order_id, min(creation_time) AS creation_time FROM delivery_orders GROUP BY order_id) o),
shares AS (SELECT date, count(*) AS users, count(*) FILTER (WHERE n = 1) AS single, count(*) FILTER (WHERE n > 1) AS several
    FROM (SELECT date, user_id, count(*) AS n FROM lc GROUP BY 1, 2) GROUP BY date), st AS (SELECT CAST(creation_time AS DATE) AS date, count(*) FILTER (WHERE is_delivered) AS delivered, count(*) FILTER (WHERE is_cancelled) AS canceled FROM status GROUP BY 1)
SELECT date, new_users, new_couriers, paying.paying_users, active_couriers, (CASE WHEN (users) IS NULL OR (users) = 0 OR (10000 * (single)) IS NULL THEN NULL ELSE sign(CAST(10000 * (single) AS HUGEINT)) * sign(CAST(users AS HUGEINT)) * ((2 * abs(CAST(10000 * (single) AS HUGEINT)) + abs(CAST(users AS HUGEINT))) // (2 * abs(CAST(users AS HUGEINT)))) / 100.0 END) AS single_order_users_share, arpu.arpu,
    coalesce(st.delivered, 0) AS delivered, coalesce(st.canceled, 0) AS canceled
FROM cum LEFT JOIN paying USING (date) LEFT JOIN active USING (date) LEFT JOIN shares USING (date) LEFT JOIN arpu USING (date) LEFT JOIN st USING (date)
ORDER BY date
