-- Each distinct topic message that is one JSON object, with the ten fields as untyped text.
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
)
SELECT "partition", "offset", id, order_id, order_time, store_number, department, register, amount, upc, name, description
FROM fields
