-- The IN list holds the 41 staple product names taxed at the reduced 10% VAT rate; all others pay 20%.
WITH ppv AS (SELECT product_id, name, price, c, r,
        CASE WHEN c IS NULL THEN NULL ELSE sign(c) * ((2 * abs(c) * r + (100 + r)) // (2 * (100 + r))) END AS vat_c
    FROM (SELECT product_id, name, price, CAST(price * 100 AS BIGINT) AS c,
                 CASE WHEN name IN ('ананас', 'апельсины', 'арбуз', 'баранина', 'батон', 'бублики', 'вафли', 'виноград', 'говядина', 'горох', 'гречка', 'груши', 'йогурт', 'курица', 'лаваш', 'лепешка', 'макароны', 'мандарины', 'масло кунжутное', 'масло льняное', 'масло оливковое', 'масло подсолнечное', 'молоко', 'мука', 'овсянка', 'рис', 'рыба вяленая', 'рыба копченая', 'сахар', 'свинина', 'сгущенка', 'семечки', 'сливки', 'сметана', 'соль', 'сосиски', 'сухарики', 'сушки', 'хлеб', 'шпроты', 'яблоки') THEN 10 ELSE 20 END AS r FROM products))
, od AS (SELECT DISTINCT order_id, creation_time, product_ids FROM delivery_orders),
cr AS (SELECT order_id, arg_min(user_id, (time, user_id)) AS user_id FROM user_actions WHERE action = 'create_order' GROUP BY 1),
cx AS (SELECT order_id, min(time) AS cancel_time FROM user_actions WHERE action = 'cancel_order' GROUP BY 1),
ac AS (SELECT order_id, arg_min(courier_id, (time, courier_id)) AS courier_id, min(time) AS accept_time FROM courier_actions WHERE action = 'accept_order' GROUP BY 1),
dl AS (SELECT order_id, min(time) AS deliver_time FROM courier_actions WHERE action = 'deliver_order' GROUP BY 1),
bv AS (SELECT od.order_id, count(p.c) AS priced_units, sum(p.c) AS c FROM od, unnest(od.product_ids) AS u(pid) JOIN ppv p ON p.product_id = u.pid GROUP BY 1)
SELECT od.order_id, od.creation_time, cr.user_id, cx.cancel_time IS NOT NULL AS cancelled, cx.cancel_time, ac.courier_id, ac.accept_time, dl.deliver_time,
    CAST(coalesce(len(od.product_ids), 0) AS INTEGER) AS units, CAST(coalesce(bv.priced_units, 0) AS INTEGER) AS priced_units,
    ((coalesce(bv.c, 0)) / 100.0) AS basket_value
FROM od LEFT JOIN cr USING (order_id) LEFT JOIN cx USING (order_id) LEFT JOIN ac USING (order_id) LEFT JOIN dl USING (order_id) LEFT JOIN bv USING (order_id)
