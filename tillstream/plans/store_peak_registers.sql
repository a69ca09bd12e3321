-- The most registers a store had active at one instant of each hour, and the first such instant.
-- The number only rises where a session starts, or at the hour's first instant for sessions going on.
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
), sessions AS (
    SELECT store_number, register, min(order_time) AS session_start, max(order_time) AS session_end
    FROM flagged
    GROUP BY store_number, register, session_no
), pieces AS (
    SELECT store_number, session_end, epoch_hour, greatest(session_start, make_timestamptz(epoch_hour * 3600000000)) AS instant
    FROM (SELECT *, unnest(range(floor(epoch_us(session_start) / 3600000000)::BIGINT,
                                 floor(epoch_us(session_end) / 3600000000)::BIGINT + 1)) AS epoch_hour
          FROM sessions)
), counted AS (
    SELECT p.store_number, p.epoch_hour, p.instant,
           (SELECT count(*) FROM sessions s
            WHERE s.store_number IS NOT DISTINCT FROM p.store_number
              AND s.session_start <= p.instant AND s.session_end >= p.instant) AS active
    FROM pieces p
)
SELECT store_number, epoch_hour, active AS peak_registers, min(instant) AS peak_time
FROM counted
GROUP BY store_number, epoch_hour, active
QUALIFY row_number() OVER (PARTITION BY store_number, epoch_hour ORDER BY active DESC) = 1
