-- Hourly item takings in the saved nested layout: one row per item with its hours in order.
WITH item_hours AS (
    SELECT store_number, department, upc, floor((epoch_us(order_time) // 1000) / 3600000)::BIGINT AS epoch_hour,
           sum(amount)::DECIMAL(28, 4) AS amount
    FROM pos_history
    GROUP BY ALL
)
SELECT store_number, department,
       [{'upc': upc, 'hours': list({'epoch_hour': epoch_hour, 'amount': amount} ORDER BY epoch_hour)}] AS sales
FROM item_hours
GROUP BY store_number, department, upc
