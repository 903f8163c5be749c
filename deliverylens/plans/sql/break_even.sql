-- The IN list holds the 41 staple product names taxed at the reduced 10% VAT rate; all others pay 20%.
WITH gp AS (WITH live AS (SELECT order_id, count(*) AS k FROM user_actions GROUP BY order_id HAVING count(*) FILTER (WHERE action = 'cancel_order') = 0),
ppv AS (SELECT product_id, name, price, c, r,
        CASE WHEN c IS NULL THEN NULL ELSE sign(c) * ((2 * abs(c) * r + (100 + r)) // (2 * (100 + r))) END AS vat_c
    FROM (SELECT product_id, name, price, CAST(price * 100 AS BIGINT) AS c,
                 CASE WHEN name IN ('ананас', 'апельсины', 'арбуз', 'баранина', 'батон', 'бублики', 'вафли', 'виноград', 'говядина', 'горох', 'гречка', 'груши', 'йогурт', 'курица', 'лаваш', 'лепешка', 'макароны', 'мандарины', 'масло кунжутное', 'масло льняное', 'масло оливковое', 'масло подсолнечное', 'молоко', 'мука', 'овсянка', 'рис', 'рыба вяленая', 'рыба копченая', 'сахар', 'свинина', 'сгущенка', 'семечки', 'сливки', 'сметана', 'соль', 'сосиски', 'сухарики', 'сушки', 'хлеб', 'шпроты', 'яблоки') THEN 10 ELSE 20 END AS r FROM products)),
units AS (SELECT o.order_id, CAST(o.creation_time AS DATE) AS date, u.pid AS product_id FROM delivery_orders o, unnest(o.product_ids) AS u(pid)),
sales AS (SELECT u.date, sum(p.c * l.k) AS rev_c, sum(p.vat_c * l.k) AS tax_c, count(DISTINCT u.order_id) AS priced FROM units u JOIN ppv p USING (product_id) JOIN live l USING (order_id) GROUP BY u.date),
created AS (SELECT CAST(creation_time AS DATE) AS date, count(DISTINCT order_id) AS n FROM delivery_orders WHERE order_id IN (SELECT order_id FROM live) GROUP BY 1),
cl AS (SELECT courier_id, order_id, action, CAST(time AS DATE) AS date FROM courier_actions WHERE order_id IN (SELECT order_id FROM live)),
deliv AS (SELECT date, count(DISTINCT order_id) FILTER (WHERE action = 'deliver_order') AS d FROM cl GROUP BY date),
cd AS (SELECT date, courier_id, count(DISTINCT order_id) FILTER (WHERE action = 'deliver_order') AS d FROM cl GROUP BY date, courier_id),
bonus AS (SELECT date, count(*) FILTER (WHERE d >= 5) AS b FROM cd GROUP BY date),
costs AS (SELECT c.date, 100 * (CASE WHEN month(c.date) < 9 THEN 120000 + 140 * c.n + 150 * dv.d + 400 * bo.b
                                   ELSE 150000 + 115 * c.n + 150 * dv.d + 500 * bo.b END) AS costs_c
    FROM created c LEFT JOIN deliv dv USING (date) LEFT JOIN bonus bo USING (date))
, daily AS (SELECT s.date, s.rev_c, c.costs_c, s.tax_c FROM sales s LEFT JOIN costs c USING (date))
SELECT date, ((rev_c) / 100.0) AS revenue, ((costs_c) / 100.0) AS costs, ((tax_c) / 100.0) AS tax,
    ((gp_c) / 100.0) AS gross_profit, ((trev) / 100.0) AS total_revenue, ((tcost) / 100.0) AS total_costs,
    ((ttax) / 100.0) AS total_tax, ((trev - ttax - tcost) / 100.0) AS total_gross_profit,
    (CASE WHEN (rev_c) IS NULL OR (rev_c) = 0 OR (10000 * (gp_c)) IS NULL THEN NULL ELSE sign(CAST(10000 * (gp_c) AS HUGEINT)) * sign(CAST(rev_c AS HUGEINT)) * ((2 * abs(CAST(10000 * (gp_c) AS HUGEINT)) + abs(CAST(rev_c AS HUGEINT))) // (2 * abs(CAST(rev_c AS HUGEINT)))) / 100.0 END) AS gross_profit_ratio, (CASE WHEN (trev) IS NULL OR (trev) = 0 OR (10000 * (trev - ttax - tcost)) IS NULL THEN NULL ELSE sign(CAST(10000 * (trev - ttax - tcost) AS HUGEINT)) * sign(CAST(trev AS HUGEINT)) * ((2 * abs(CAST(10000 * (trev - ttax - tcost) AS HUGEINT)) + abs(CAST(trev AS HUGEINT))) // (2 * abs(CAST(trev AS HUGEINT)))) / 100.0 END) AS total_gross_profit_ratio
FROM (SELECT *, rev_c - costs_c - tax_c AS gp_c, sum(rev_c) OVER w AS trev, sum(costs_c) OVER w AS tcost,
             sum(tax_c) OVER w AS ttax FROM daily WINDOW w AS (ORDER BY date))
)
SELECT min(date) FILTER (WHERE gross_profit > 0) AS first_profit_date,
    min(date) FILTER (WHERE gross_profit > 0 AND date > coalesce((SELECT max(date) FROM gp WHERE gross_profit <= 0), DATE '0001-01-01')) AS sustained_from,
    min(date) FILTER (WHERE total_gross_profit > 0) AS payback_date FROM gp
