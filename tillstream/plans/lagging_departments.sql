-- Departments whose chain-wide hourly takings rank strictly worsened over their
-- three latest hours with takings (trim to three hours first, then rank).
WITH takings AS (
    SELECT department,
           floor((epoch_us(order_time) // 1000) / 3600000)::BIGINT AS epoch_hour,
           sum(amount) AS amount
    FROM pos_history
    GROUP BY ALL
), recent AS (
    SELECT * FROM takings
    QUALIFY row_number() OVER (PARTITION BY department ORDER BY epoch_hour DESC) <= 3
), ranked AS (
    SELECT *,
           (row_number() OVER (PARTITION BY epoch_hour
                               ORDER BY amount DESC, department ASC NULLS LAST) - 1)::INTEGER AS rank
    FROM recent
), history AS (
    SELECT department, list({'epoch_hour': epoch_hour, 'rank': rank} ORDER BY epoch_hour) AS ranks
    FROM ranked
    GROUP BY department
)
SELECT department, ranks
FROM history
WHERE len(ranks) = 3 AND ranks[1].rank < ranks[2].rank AND ranks[2].rank < ranks[3].rank
