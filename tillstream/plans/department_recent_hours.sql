-- Each department's three latest hours with takings and their chain-wide totals.
WITH takings AS (
    SELECT department, floor((epoch_us(order_time) // 1000) / 3600000)::BIGINT AS epoch_hour, sum(amount)::DECIMAL(28, 4) AS amount
    FROM pos_history
    GROUP BY ALL
)
SELECT department, epoch_hour, amount
FROM takings
QUALIFY row_number() OVER (PARTITION BY department ORDER BY epoch_hour DESC) <= 3
