-- Per topic partition: stored rows, distinct messages, valid and rejected messages, offset span.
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
), per_partition AS (
    SELECT "partition", count(*)::BIGINT AS rows, min("offset") AS first_offset, max("offset") AS last_offset
    FROM pos_feed
    GROUP BY "partition"
), distinct_messages AS (
    SELECT "partition", count(*)::BIGINT AS messages FROM messages GROUP BY "partition"
), valid_messages AS (
    SELECT "partition", count(*)::BIGINT AS valid FROM valid GROUP BY "partition"
)
SELECT p."partition", p.rows, d.messages, coalesce(v.valid, 0)::BIGINT AS valid,
       (d.messages - coalesce(v.valid, 0))::BIGINT AS bad, p.first_offset, p.last_offset
FROM per_partition p
JOIN distinct_messages d ON p."partition" IS NOT DISTINCT FROM d."partition"
LEFT JOIN valid_messages v ON p."partition" IS NOT DISTINCT FROM v."partition"
