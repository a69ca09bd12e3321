-- Per register, (last scan before, false) and (first scan after, true) around each idle gap, in time order.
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
), registers AS (
    SELECT DISTINCT store_number, register FROM pos_history
)
SELECT r.store_number, r.register,
       coalesce(list({'time': e.time, 'active': e.active} ORDER BY e.idle_from, e.k)
                    FILTER (WHERE e.time IS NOT NULL), []) AS state
FROM registers r
LEFT JOIN entries e
  ON r.store_number IS NOT DISTINCT FROM e.store_number AND r.register IS NOT DISTINCT FROM e.register
GROUP BY r.store_number, r.register
