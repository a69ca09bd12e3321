-- Every department with takings in an hour, ranked chain-wide, without trimming.
WITH takings AS (
    SELECT department, floor((epoch_us(order_time) // 1000) / 3600000)::BIGINT AS epoch_hour, sum(amount)::DECIMAL(28, 4) AS amount
    FROM pos_history
    GROUP BY ALL
)
SELECT epoch_hour, department, amount,
       (row_number() OVER (PARTITION BY epoch_hour ORDER BY amount DESC, department ASC NULLS LAST) - 1)::INTEGER AS rank
FROM takings
