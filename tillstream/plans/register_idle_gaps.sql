-- Every pair of consecutive scans of a register more than ten minutes apart.
WITH scans AS (
    SELECT store_number, register, order_time,
           lag(order_time) OVER (PARTITION BY store_number, register ORDER BY order_time) AS prev_time
    FROM pos_history
)
SELECT store_number, register, prev_time AS idle_from, order_time AS idle_to,
       (epoch_us(order_time) // 1000 - epoch_us(prev_time) // 1000)::BIGINT AS idle_ms
FROM scans
WHERE epoch_us(order_time) // 1000 - epoch_us(prev_time) // 1000 > 600000
