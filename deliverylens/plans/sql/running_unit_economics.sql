-- The IN list holds the 41 staple product names taxed at the reduced 10% VAT rate; all others pay 20%.
WITH live AS (SELECT order_id, count(*) AS k FROM user_actions GROUP BY order_id HAVING count(*) FILTER (WHERE action = 'cancel_order') = 0),
cancelled AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'),
ppv AS (SELECT product_id, name, price, c, r,
        CASE WHEN c IS NULL THEN NULL ELSE sign(c) * ((2 * abs(c) * r + (100 + r)) // (2 * (100 + r))) END AS vat_c
    FROM (SELECT product_id, name, price, CAST(price * 100 AS BIGINT) AS c,
                 CASE WHEN name IN ('ананас', 'апельсины', 'арбуз', 'баранина', 'батон', 'бублики', 'вафли', 'виноград', 'говядина', 'горох', 'гречка', 'груши', 'йогурт', 'курица', 'лаваш', 'лепешка', 'макароны', 'мандарины', 'масло кунжутное', 'масло льняное', 'масло оливковое', 'масло подсолнечное', 'молоко', 'мука', 'овсянка', 'рис', 'рыба вяленая', 'рыба копченая', 'сахар', 'свинина', 'сгущенка', 'семечки', 'сливки', 'сметана', 'соль', 'сосиски', 'сухарики', 'сушки', 'хлеб', 'шпроты', 'яблоки') THEN 10 ELSE 20 END AS r FROM products)),
units AS (SELECT o.order_id, CAST(o.creation_time AS DATE) AS date, u.pid AS product_id FROM delivery_orders o, unnest(o.product_ids) AS u(pid)),
sales AS (SELECT u.date, sum(p.c * l.k) AS rev_c, sum(p.vat_c * l.k) AS tax_c, count(DISTINCT u.order_id) AS priced FROM units u JOIN ppv p USING (product_id) JOIN live l USING (order_id) GROUP BY u.date),
ufirst AS (SELECT user_id, CAST(min(time) AS DATE) AS first_date FROM user_actions GROUP BY user_id),
lc AS (SELECT user_id, order_id, time, CAST(time AS DATE) AS date FROM user_actions WHERE action = 'create_order' AND order_id NOT IN (SELECT order_id FROM cancelled)),
fod AS (SELECT user_id, min(date) AS first_order_date FROM lc GROUP BY user_id)
, d AS (SELECT s.date, s.rev_c, s.priced, u.nu, p.np FROM sales s
    JOIN (SELECT first_date AS date, count(*) AS nu FROM ufirst GROUP BY 1) u USING (date)
    JOIN (SELECT first_order_date AS date, count(*) AS np FROM fod GROUP BY 1) p USING (date))
SELECT date, (CASE WHEN (sum(nu) OVER w) IS NULL OR (sum(nu) OVER w) = 0 OR (sum(rev_c) OVER w) IS NULL THEN NULL ELSE sign(CAST(sum(rev_c) OVER w AS HUGEINT)) * sign(CAST(sum(nu) OVER w AS HUGEINT)) * ((2 * abs(CAST(sum(rev_c) OVER w AS HUGEINT)) + abs(CAST(sum(nu) OVER w AS HUGEINT))) // (2 * abs(CAST(sum(nu) OVER w AS HUGEINT)))) / 100.0 END) AS running_arpu,
    (CASE WHEN (sum(np) OVER w) IS NULL OR (sum(np) OVER w) = 0 OR (sum(rev_c) OVER w) IS NULL THEN NULL ELSE sign(CAST(sum(rev_c) OVER w AS HUGEINT)) * sign(CAST(sum(np) OVER w AS HUGEINT)) * ((2 * abs(CAST(sum(rev_c) OVER w AS HUGEINT)) + abs(CAST(sum(np) OVER w AS HUGEINT))) // (2 * abs(CAST(sum(np) OVER w AS HUGEINT)))) / 100.0 END) AS running_arppu, (CASE WHEN (sum(priced) OVER w) IS NULL OR (sum(priced) OVER w) = 0 OR (sum(rev_c) OVER w) IS NULL THEN NULL ELSE sign(CAST(sum(rev_c) OVER w AS HUGEINT)) * sign(CAST(sum(priced) OVER w AS HUGEINT)) * ((2 * abs(CAST(sum(rev_c) OVER w AS HUGEINT)) + abs(CAST(sum(priced) OVER w AS HUGEINT))) // (2 * abs(CAST(sum(priced) OVER w AS HUGEINT)))) / 100.0 END) AS running_aov
FROM d WINDOW w AS (ORDER BY date) ORDER BY date
