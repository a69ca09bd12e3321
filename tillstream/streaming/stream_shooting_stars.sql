-- The live shooting-stars report over the valid topic messages, hours cut toward zero.
WITH feed_transactions AS (
    WITH messages AS (
        SELECT DISTINCT ON ("partition", "offset") "partition", "offset", value
        FROM pos_feed
    ), first_objects AS (
        -- Text after a complete object is ignored: when the whole value is not
        -- JSON, keep its leading flat object (up to the first closing brace
        -- outside a string).
        SELECT *,
               CASE WHEN coalesce(json_valid(value), false) THEN value
                    ELSE nullif(regexp_extract(value, '^\s*\{([^{}"]|"([^"\\]|\\.)*")*\}', 0), '')
               END AS object_text
        FROM messages
    ), objects AS (
        SELECT "partition", "offset", object_text
        FROM first_objects
        WHERE object_text IS NOT NULL AND coalesce(try(json_type(object_text::JSON)) = 'OBJECT', false)
    ), fields AS (
        SELECT "partition", "offset",
               json_keys(object_text::JSON) AS keys,
               json_extract_string(object_text::JSON, '$.id') AS id,
               json_extract_string(object_text::JSON, '$.order_id') AS order_id,
               json_extract_string(object_text::JSON, '$.order_time') AS order_time,
               json_extract_string(object_text::JSON, '$.store_number') AS store_number,
               json_extract_string(object_text::JSON, '$.department') AS department,
               json_extract_string(object_text::JSON, '$.register') AS register,
               json_extract_string(object_text::JSON, '$.amount') AS amount,
               json_extract_string(object_text::JSON, '$.upc') AS upc,
               json_extract_string(object_text::JSON, '$.name') AS name,
               json_extract_string(object_text::JSON, '$.description') AS description
        FROM objects
    ), valid AS (
        SELECT * FROM fields
        WHERE list_has_all(keys, ['id', 'order_id', 'order_time', 'store_number', 'department',
                                  'register', 'amount', 'upc', 'name', 'description'])
          AND order_time IS NOT NULL AND regexp_full_match(order_time, '-?[0-9]+')
          AND length(ltrim(ltrim(order_time, '-'), '0')) <= 13
          AND abs(order_time::BIGINT) <= 9223372036854
          AND amount IS NOT NULL
          AND regexp_full_match(amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND try_cast(amount AS DECIMAL(18, 4)) IS NOT NULL
          AND try_cast(amount AS DECIMAL(38, 20)) = try_cast(amount AS DECIMAL(18, 4))
    )
    SELECT "partition", "offset", id, order_id, make_timestamptz(order_time::BIGINT * 1000) AS order_time,
           store_number, department, register, amount::DECIMAL(18, 4) AS amount, upc, name, description
    FROM valid
), item_hours AS (
    SELECT store_number, department, upc,
           trunc((epoch_us(order_time) // 1000) / 3600000)::BIGINT AS epoch_hour,
           sum(amount) AS amount
    FROM feed_transactions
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
SELECT store_number, department, epoch_hour, upc, share_change
FROM changes
WHERE epoch_hour >= last_hour - 5 AND share_change IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_number, department, epoch_hour
                           ORDER BY share_change DESC, upc ASC NULLS LAST) = 1
