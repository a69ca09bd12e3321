-- Per dropped file: lines, valid and bad lines, and the span of valid order times.
WITH messages AS (
    SELECT path, line_no, line AS value
    FROM drop_lines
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
    SELECT path, line_no, object_text
    FROM first_objects
    WHERE object_text IS NOT NULL AND coalesce(try(json_type(object_text::JSON)) = 'OBJECT', false)
), fields AS (
    SELECT path, line_no,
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
), typed AS (
    SELECT path, line_no, make_timestamptz(order_time::BIGINT * 1000) AS order_time
    FROM valid
)
SELECT m.path, count(*)::BIGINT AS lines, count(t.line_no)::BIGINT AS valid_lines,
       (count(*) - count(t.line_no))::BIGINT AS bad_lines,
       min(t.order_time) AS first_order_time, max(t.order_time) AS last_order_time
FROM messages m
LEFT JOIN typed t ON m.path = t.path AND m.line_no = t.line_no
GROUP BY m.path
