-- The IN list holds the 41 staple product names taxed at the reduced 10% VAT rate; all others pay 20%.
WITH live AS (SELECT order_id, count(*) AS k FROM user_actions GROUP BY order_id HAVING count(*) FILTER (WHERE action = 'cancel_order') = 0),
ppv AS (SELECT product_id, name, price, c, r,
        CASE WHEN c IS NULL THEN NULL ELSE sign(c) * ((2 * abs(c) * r + (100 + r)) // (2 * (100 + r))) END AS vat_c
    FROM (SELECT product_id, name, price, CAST(price * 100 AS BIGINT) AS c,
                 CASE WHEN name IN ('ананас', 'апельсины', 'арбуз', 'баранина', 'батон', 'бублики', 'вафли', 'виноград', 'говядина', 'горох', 'гречка', 'груши', 'йогурт', 'курица', 'лаваш', 'лепешка', 'макароны', 'мандарины', 'масло кунжутное', 'масло льняное', 'масло оливковое', 'масло подсолнечное', 'молоко', 'мука', 'овсянка', 'рис', 'рыба вяленая', 'рыба копченая', 'сахар', 'свинина', 'сгущенка', 'семечки', 'сливки', 'сметана', 'соль', 'сосиски', 'сухарики', 'сушки', 'хлеб', 'шпроты', 'яблоки') THEN 10 ELSE 20 END AS r FROM products)),
units AS (SELECT o.order_id, CAST(o.creation_time AS DATE) AS date, u.pid AS product_id FROM delivery_orders o, unnest(o.product_ids) AS u(pid)),
sales AS (SELECT u.date, sum(p.c * l.k) AS rev_c, sum(p.vat_c * l.k) AS tax_c, count(DISTINCT u.order_id) AS priced FROM units u JOIN ppv p USING (product_id) JOIN live l USING (order_id) GROUP BY u.date)
SELECT date, ((rev_c) / 100.0) AS revenue, priced AS priced_orders FROM sales ORDER BY date
