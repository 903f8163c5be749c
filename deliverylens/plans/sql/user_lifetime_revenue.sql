-- The IN list holds the 41 staple product names taxed at the reduced 10% VAT rate; all others pay 20%.
WITH cancelled AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'),
ppv AS (SELECT product_id, name, price, c, r,
        CASE WHEN c IS NULL THEN NULL ELSE sign(c) * ((2 * abs(c) * r + (100 + r)) // (2 * (100 + r))) END AS vat_c
    FROM (SELECT product_id, name, price, CAST(price * 100 AS BIGINT) AS c,
                 CASE WHEN name IN ('ананас', 'апельсины', 'арбуз', 'баранина', 'батон', 'бублики', 'вафли', 'виноград', 'говядина', 'горох', 'гречка', 'груши', 'йогурт', 'курица', 'лаваш', 'лепешка', 'макароны', 'мандарины', 'масло кунжутное', 'масло льняное', 'масло оливковое', 'масло подсолнечное', 'молоко', 'мука', 'овсянка', 'рис', 'рыба вяленая', 'рыба копченая', 'сахар', 'свинина', 'сгущенка', 'семечки', 'сливки', 'сметана', 'соль', 'сосиски', 'сухарики', 'сушки', 'хлеб', 'шпроты', 'яблоки') THEN 10 ELSE 20 END AS r FROM products)),
lc AS (SELECT user_id, order_id, time, CAST(time AS DATE) AS date FROM user_actions WHERE action = 'create_order' AND order_id NOT IN (SELECT order_id FROM cancelled))
, uo AS (SELECT DISTINCT user_id, order_id FROM lc),
od AS (SELECT DISTINCT order_id, creation_time, product_ids FROM delivery_orders),
ov AS (SELECT od.order_id, sum(p.c) AS c FROM od, unnest(od.product_ids) AS u(pid) JOIN ppv p ON p.product_id = u.pid GROUP BY 1)
SELECT uo.user_id, count(DISTINCT uo.order_id) AS orders, ((coalesce(sum(ov.c), 0)) / 100.0) AS revenue,
    min(CAST(od.creation_time AS DATE)) AS first_order_date, max(CAST(od.creation_time AS DATE)) AS last_order_date
FROM uo LEFT JOIN od USING (order_id) LEFT JOIN ov USING (order_id) GROUP BY uo.user_id
