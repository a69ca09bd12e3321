-- Runs of a register's scans in which each scan is at most ten minutes after the one before.
-- Works on distinct scan times (with their row counts) so that ties cannot reorder.
WITH times AS (
    SELECT store_number, register, order_time, count(*) AS n
    FROM pos_history
    GROUP BY ALL
), scans AS (
    SELECT *, lag(order_time) OVER (PARTITION BY store_number, register ORDER BY order_time) AS prev_time
    FROM times
), flagged AS (
    SELECT *, sum(CASE WHEN prev_time IS NULL
                         OR epoch_us(order_time) // 1000 - epoch_us(prev_time) // 1000 > 600000
                       THEN 1 ELSE 0 END)
                OVER (PARTITION BY store_number, register ORDER BY order_time
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM scans
)
SELECT store_number, register, min(order_time) AS session_start, max(order_time) AS session_end,
       sum(n)::BIGINT AS scans
FROM flagged
GROUP BY store_number, register, session_no
