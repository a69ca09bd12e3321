-- Distinct non-null upc strings per department and hour across the chain.
SELECT department, floor((epoch_us(order_time) // 1000) / 3600000)::BIGINT AS epoch_hour,
       count(DISTINCT upc)::DOUBLE AS distinct_items
FROM pos_history
GROUP BY ALL
