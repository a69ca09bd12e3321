-- Rejected records by source (the topic or the file drops) and reason code.
WITH feed_messages AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", value
    FROM pos_feed
), feed_first_objects AS (
    -- Text after a complete object is ignored: when the whole value is not
    -- JSON, keep its leading flat object (up to the first closing brace
    -- outside a string).
    SELECT *,
           CASE WHEN coalesce(json_valid(value), false) THEN value
                ELSE nullif(regexp_extract(value, '^\s*\{([^{}"]|"([^"\\]|\\.)*")*\}', 0), '')
           END AS object_text
    FROM feed_messages
), feed_objects AS (
    SELECT "partition", "offset", value,
           object_text IS NOT NULL AND coalesce(try(json_type(object_text::JSON)) = 'OBJECT', false) AS is_object,
           object_text
    FROM feed_first_objects
), feed_fields AS (
    SELECT *,
           CASE WHEN is_object THEN json_keys(object_text::JSON) END AS keys,
           CASE WHEN is_object THEN json_extract_string(object_text::JSON, '$.order_time') END AS order_time,
           CASE WHEN is_object THEN json_extract_string(object_text::JSON, '$.amount') END AS amount
    FROM feed_objects
), feed_checked AS (
    SELECT *,
           CASE WHEN NOT is_object THEN 'malformed_json'
                WHEN NOT list_has_all(keys, ['id', 'order_id', 'order_time', 'store_number', 'department',
                                             'register', 'amount', 'upc', 'name', 'description'])
                     THEN 'missing_field'
                WHEN order_time IS NULL OR NOT regexp_full_match(order_time, '-?[0-9]+')
                     OR length(ltrim(ltrim(order_time, '-'), '0')) > 13
                     OR abs(order_time::BIGINT) > 9223372036854 THEN 'invalid_order_time'
                WHEN amount IS NULL
                     OR NOT regexp_full_match(amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     OR try_cast(amount AS DECIMAL(18, 4)) IS NULL
                     OR try_cast(amount AS DECIMAL(38, 20)) <> try_cast(amount AS DECIMAL(18, 4))
                     THEN 'invalid_amount'
           END AS error
    FROM feed_fields
), drop_messages AS (
    SELECT path, line_no, line AS value
    FROM drop_lines
), drop_first_objects AS (
    -- Text after a complete object is ignored: when the whole value is not
    -- JSON, keep its leading flat object (up to the first closing brace
    -- outside a string).
    SELECT *,
           CASE WHEN coalesce(json_valid(value), false) THEN value
                ELSE nullif(regexp_extract(value, '^\s*\{([^{}"]|"([^"\\]|\\.)*")*\}', 0), '')
           END AS object_text
    FROM drop_messages
), drop_objects AS (
    SELECT path, line_no, value,
           object_text IS NOT NULL AND coalesce(try(json_type(object_text::JSON)) = 'OBJECT', false) AS is_object,
           object_text
    FROM drop_first_objects
), drop_fields AS (
    SELECT *,
           CASE WHEN is_object THEN json_keys(object_text::JSON) END AS keys,
           CASE WHEN is_object THEN json_extract_string(object_text::JSON, '$.order_time') END AS order_time,
           CASE WHEN is_object THEN json_extract_string(object_text::JSON, '$.amount') END AS amount
    FROM drop_objects
), drop_checked AS (
    SELECT *,
           CASE WHEN NOT is_object THEN 'malformed_json'
                WHEN NOT list_has_all(keys, ['id', 'order_id', 'order_time', 'store_number', 'department',
                                             'register', 'amount', 'upc', 'name', 'description'])
                     THEN 'missing_field'
                WHEN order_time IS NULL OR NOT regexp_full_match(order_time, '-?[0-9]+')
                     OR length(ltrim(ltrim(order_time, '-'), '0')) > 13
                     OR abs(order_time::BIGINT) > 9223372036854 THEN 'invalid_order_time'
                WHEN amount IS NULL
                     OR NOT regexp_full_match(amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     OR try_cast(amount AS DECIMAL(18, 4)) IS NULL
                     OR try_cast(amount AS DECIMAL(38, 20)) <> try_cast(amount AS DECIMAL(18, 4))
                     THEN 'invalid_amount'
           END AS error
    FROM drop_fields
)
SELECT 'feed' AS source, error, count(*)::BIGINT AS records FROM feed_checked WHERE error IS NOT NULL GROUP BY error
UNION ALL
SELECT 'drops' AS source, error, count(*)::BIGINT AS records FROM drop_checked WHERE error IS NOT NULL GROUP BY error
