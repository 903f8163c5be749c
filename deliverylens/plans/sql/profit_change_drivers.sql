-- The IN list holds the 41 staple product names taxed at the reduced 10% VAT rate; all others pay 20%.
WITH ppv AS (SELECT product_id, name, price, c, r,
        CASE WHEN c IS NULL THEN NULL ELSE sign(c) * ((2 * abs(c) * r + (100 + r)) // (2 * (100 + r))) END AS vat_c
    FROM (SELECT product_id, name, price, CAST(price * 100 AS BIGINT) AS c,
                 CASE WHEN name IN ('ананас', 'апельсины', 'арбуз', 'баранина', 'батон', 'бублики', 'вафли', 'виноград', 'говядина', 'горох', 'гречка', 'груши', 'йогурт', 'курица', 'лаваш', 'лепешка', 'макароны', 'мандарины', 'масло кунжутное', 'масло льняное', 'масло оливковое', 'масло подсолнечное', 'молоко', 'мука', 'овсянка', 'рис', 'рыба вяленая', 'рыба копченая', 'сахар', 'свинина', 'сгущенка', 'семечки', 'сливки', 'сметана', 'соль', 'сосиски', 'сухарики', 'сушки', 'хлеб', 'шпроты', 'яблоки') THEN 10 ELSE 20 END AS r FROM products)),
live AS (SELECT DISTINCT order_id, CAST(creation_time AS DATE) AS date, product_ids FROM delivery_orders
    WHERE order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order')),
baskets AS (SELECT date, sum(price) AS r, sum(vat_c) / 100.0 AS v FROM (SELECT date, unnest(product_ids) AS product_id FROM live) JOIN ppv USING (product_id) GROUP BY date),
done AS (SELECT DISTINCT order_id, courier_id, CAST(time AS DATE) AS date FROM courier_actions
    WHERE action = 'deliver_order' AND order_id IN (SELECT order_id FROM live)),
bonus AS (SELECT date, courier_id FROM done GROUP BY ALL HAVING count(*) >= 5),
daily AS (SELECT date, count(*) AS o, 0 AS r, 0 AS v, 0 AS d, 0 AS b, 1 AS days FROM live GROUP BY date
    UNION ALL SELECT date, 0, r, v, 0, 0, 0 FROM baskets
    UNION ALL SELECT date, 0, 0, 0, count(DISTINCT order_id), 0, 0 FROM done GROUP BY date
    UNION ALL SELECT date, 0, 0, 0, 0, count(*), 0 FROM bonus GROUP BY date),
means AS (SELECT month(date) >= 9 AS late, CAST(sum(o) AS DOUBLE) / sum(days) AS o, CAST(sum(r) AS DOUBLE) / sum(days) AS r, CAST(sum(v) AS DOUBLE) / sum(days) AS v,
    CAST(sum(d) AS DOUBLE) / sum(days) AS d, CAST(sum(b) AS DOUBLE) / sum(days) AS b FROM daily GROUP BY 1 HAVING sum(days) > 0),
drivers AS (SELECT unnest([
    {'driver': 'orders', 'amount': (y.o - x.o) * x.r / x.o}, {'driver': 'basket_value', 'amount': y.r - y.o * x.r / x.o},
    {'driver': 'vat', 'amount': x.v - y.v}, {'driver': 'assembly_volume', 'amount': 140 * (x.o - y.o)},
    {'driver': 'assembly_tariff', 'amount': 25 * y.o}, {'driver': 'delivery_volume', 'amount': 150 * (x.d - y.d)},
    {'driver': 'bonus_volume', 'amount': 400 * (x.b - y.b)}, {'driver': 'bonus_tariff', 'amount': -100 * y.b},
    {'driver': 'fixed_costs', 'amount': CAST(-30000 AS DOUBLE)}], recursive := true)
    FROM means x JOIN means y ON NOT x.late AND y.late)
SELECT driver, amount FROM drivers UNION ALL SELECT 'total', sum(amount) FROM drivers HAVING count(*) > 0
