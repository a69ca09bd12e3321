-- Twelve hourly amounts per item ending at its own latest hour, zero where nothing sold.
WITH item_hours AS (
    SELECT store_number, department, upc, floor((epoch_us(order_time) // 1000) / 3600000)::BIGINT AS epoch_hour, sum(amount) AS amount
    FROM pos_history
    GROUP BY ALL
), latest AS (
    SELECT store_number, department, upc, max(epoch_hour) AS last_hour
    FROM item_hours
    GROUP BY ALL
), grid AS (
    SELECT latest.*, g.epoch_hour
    FROM latest, LATERAL (SELECT unnest(range(latest.last_hour - 11, latest.last_hour + 1)) AS epoch_hour) g
), filled AS (
    SELECT grid.*, coalesce(item_hours.amount, 0) AS amount
    FROM grid LEFT JOIN item_hours
      ON grid.store_number IS NOT DISTINCT FROM item_hours.store_number
     AND grid.department IS NOT DISTINCT FROM item_hours.department
     AND grid.upc IS NOT DISTINCT FROM item_hours.upc
     AND grid.epoch_hour = item_hours.epoch_hour
), trailing_sums AS (
    SELECT *, sum(amount) OVER (PARTITION BY store_number, department, upc ORDER BY epoch_hour
                                ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS total
    FROM filled
), shares AS (
    SELECT *, CASE WHEN amount = 0 THEN 0.0
                   WHEN total = 0 THEN NULL
                   ELSE amount::DOUBLE / total::DOUBLE END AS share
    FROM trailing_sums
    WHERE epoch_hour >= last_hour - 6
), changes AS (
    SELECT *, share - lag(share) OVER (PARTITION BY store_number, department, upc ORDER BY epoch_hour) AS share_change
    FROM shares
)
SELECT store_number, department, upc, epoch_hour, amount::DECIMAL(28, 4) AS amount
FROM filled
