-- Each department's (hour, rank) pairs, in hour order, after trimming to three hours.
WITH takings AS (
    SELECT department, floor((epoch_us(order_time) // 1000) / 3600000)::BIGINT AS epoch_hour, sum(amount) AS amount
    FROM pos_history
    GROUP BY ALL
), recent AS (
    SELECT * FROM takings
    QUALIFY row_number() OVER (PARTITION BY department ORDER BY epoch_hour DESC) <= 3
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY epoch_hour
                                  ORDER BY amount DESC, department ASC NULLS LAST) - 1)::INTEGER AS rank
    FROM recent
)
SELECT department, list({'epoch_hour': epoch_hour, 'rank': rank} ORDER BY epoch_hour) AS ranks
FROM ranked
GROUP BY department
