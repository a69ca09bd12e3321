-- Per register: number, total and longest idle gap, first and last scan.
WITH scans AS (
    SELECT store_number, register, order_time,
           epoch_us(order_time) // 1000
             - epoch_us(lag(order_time) OVER (PARTITION BY store_number, register ORDER BY order_time)) // 1000
             AS diff_ms
    FROM pos_history
)
SELECT store_number, register,
       count(*) FILTER (WHERE diff_ms > 600000)::BIGINT AS gaps,
       coalesce(sum(diff_ms) FILTER (WHERE diff_ms > 600000), 0)::BIGINT AS idle_ms,
       max(diff_ms) FILTER (WHERE diff_ms > 600000)::BIGINT AS longest_idle_ms,
       min(order_time) AS first_scan, max(order_time) AS last_scan
FROM scans
GROUP BY store_number, register
