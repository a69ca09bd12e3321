-- Every scan time of each register in ascending order, repeats kept.
SELECT store_number, register, list(order_time ORDER BY order_time) AS scan_times
FROM pos_history
GROUP BY store_number, register
