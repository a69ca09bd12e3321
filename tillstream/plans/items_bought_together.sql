-- Pairs of items that at least one order in a thousand holds together.
WITH held AS (
    SELECT DISTINCT order_id, upc FROM pos_history WHERE order_id IS NOT NULL AND upc IS NOT NULL
), single AS (
    SELECT upc, count(*) AS orders FROM held GROUP BY upc
), together AS (
    SELECT a.upc, b.upc AS other_upc, count(*) AS orders_together
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.upc < b.upc
    GROUP BY ALL
), n AS (
    SELECT count(DISTINCT order_id) AS orders FROM pos_history
)
SELECT t.upc, t.other_upc, t.orders_together, a.orders AS upc_orders, b.orders AS other_upc_orders,
       n.orders::DOUBLE * t.orders_together / (a.orders::DOUBLE * b.orders) AS lift
FROM together t JOIN single a ON a.upc = t.upc JOIN single b ON b.upc = t.other_upc CROSS JOIN n
WHERE 1000 * t.orders_together >= n.orders
