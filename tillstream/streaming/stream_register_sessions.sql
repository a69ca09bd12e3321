-- Live register sessions over the valid topic messages.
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
), times AS (
    SELECT store_number, register, order_time, count(*) AS n
    FROM feed_transactions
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
