-- Chain-wide takings per department and hour, every store summed.
SELECT department, floor((epoch_us(order_time) // 1000) / 3600000)::BIGINT AS epoch_hour,
       sum(amount)::DECIMAL(28, 4) AS amount
FROM pos_history
GROUP BY ALL
