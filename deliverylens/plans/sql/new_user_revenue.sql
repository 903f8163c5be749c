-- The IN list holds the 41 staple product names taxed at the reduced 10% VAT rate; all others pay 20%.
WITH cancelled AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'),
ppv AS (SELECT product_id, name, price, c, r,
        CASE WHEN c IS NULL THEN NULL ELSE sign(c) * ((2 * abs(c) * r + (100 + r)) // (2 * (100 + r))) END AS vat_c
    FROM (SELECT product_id, name, price, CAST(price * 100 AS BIGINT) AS c,
                 CASE WHEN name IN ('ананас', 'апельсины', 'арбуз', 'баранина', 'батон', 'бублики', 'вафли', 'виноград', 'говядина', 'горох', 'гречка', 'груши', 'йогурт', 'курица', 'лаваш', 'лепешка', 'макароны', 'мандарины', 'масло кунжутное', 'масло льняное', 'масло оливковое', 'масло подсолнечное', 'молоко', 'мука', 'овсянка', 'рис', 'рыба вяленая', 'рыба копченая', 'сахар', 'свинина', 'сгущенка', 'семечки', 'сливки', 'сметана', 'соль', 'сосиски', 'сухарики', 'сушки', 'хлеб', 'шпроты', 'яблоки') THEN 10 ELSE 20 END AS r FROM products)),
units AS (SELECT o.order_id, CAST(o.creation_time AS DATE) AS date, u.pid AS product_id FROM delivery_orders o, unnest(o.product_ids) AS u(pid)),
lc AS (SELECT user_id, order_id, time, CAST(time AS DATE) AS date FROM user_actions WHERE action = 'create_order' AND order_id NOT IN (SELECT order_id FROM cancelled)),
udr AS (SELECT u.date, a.user_id, sum(p.c) AS rev_c FROM lc a JOIN units u USING (order_id) JOIN ppv p USING (product_id) GROUP BY u.date, a.user_id),
ufirst AS (SELECT user_id, CAST(min(time) AS DATE) AS first_date FROM user_actions GROUP BY user_id)
SELECT r.date, ((sum(r.rev_c)) / 100.0) AS new_users_revenue FROM udr r JOIN ufirst f USING (user_id) WHERE r.date = f.first_date GROUP BY r.date ORDER BY 1
