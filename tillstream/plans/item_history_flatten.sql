-- One row per stored hour entry of the saved nested item histories.
WITH items AS (
    SELECT store_number, department, unnest(sales) AS item
    FROM item_state
), entries AS (
    SELECT store_number, department, item.upc AS upc, unnest(item.hours) AS entry
    FROM items
)
SELECT store_number, department, upc, entry.epoch_hour AS epoch_hour, entry.amount AS amount
FROM entries
