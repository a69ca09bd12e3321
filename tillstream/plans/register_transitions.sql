-- Status changes as flat rows: inactive at the scan before each idle gap, active at the scan after.
WITH scans AS (
    SELECT store_number, register, order_time,
           lag(order_time) OVER (PARTITION BY store_number, register ORDER BY order_time) AS prev_time
    FROM pos_history
), gaps AS (
    SELECT store_number, register, prev_time AS idle_from, order_time AS idle_to
    FROM scans
    WHERE epoch_us(order_time) // 1000 - epoch_us(prev_time) // 1000 > 600000
), entries AS (
    SELECT store_number, register, idle_from, 0 AS k, idle_from AS time, false AS active FROM gaps
    UNION ALL
    SELECT store_number, register, idle_from, 1 AS k, idle_to AS time, true AS active FROM gaps
)
SELECT store_number, register,
       (row_number() OVER (PARTITION BY store_number, register ORDER BY idle_from, k) - 1)::INTEGER AS seq,
       time, active
FROM entries
