-- Exact takings per store, department, item and hour.
SELECT store_number, department, upc, floor((epoch_us(order_time) // 1000) / 3600000)::BIGINT AS epoch_hour,
       sum(amount)::DECIMAL(28, 4) AS amount
FROM pos_history
GROUP BY ALL
