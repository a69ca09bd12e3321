-- Scan times of each register per UTC day, ascending, repeated once per row.
SELECT store_number, register, CAST(order_time AS DATE) AS day, list(order_time ORDER BY order_time) AS scan_times
FROM pos_history
GROUP BY ALL
