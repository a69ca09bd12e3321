-- Where the hourly lagging-departments report as published differs from the one with late messages included.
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
), transactions AS (
    SELECT "partition", "offset", id, order_id, make_timestamptz(order_time::BIGINT * 1000) AS order_time,
           store_number, department, register, amount::DECIMAL(18, 4) AS amount, upc, name, description,
           trunc(order_time::BIGINT / 3600000)::BIGINT AS epoch_hour
    FROM valid
), arrivals AS (
    SELECT DISTINCT "partition", "offset", broker_time FROM pos_feed
), sums AS (
    SELECT department, epoch_hour, floor(epoch_us(broker_time) / 3600000000)::BIGINT AS arrival_hour, sum(amount) AS amount
    FROM transactions JOIN arrivals USING ("partition", "offset")
    GROUP BY ALL
), as_of AS (
    SELECT DISTINCT epoch_hour AS as_of_hour FROM sums
), known AS (
    SELECT report, as_of_hour, department, epoch_hour, sum(amount) AS amount
    FROM as_of CROSS JOIN (VALUES ('published'), ('final')) r(report)
    JOIN sums ON epoch_hour <= as_of_hour AND (report = 'final' OR arrival_hour <= as_of_hour)
    GROUP BY report, as_of_hour, department, epoch_hour
    QUALIFY row_number() OVER (PARTITION BY report, as_of_hour, department ORDER BY epoch_hour DESC) <= 3
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY report, as_of_hour, epoch_hour
                                  ORDER BY amount DESC, department ASC NULLS LAST) - 1)::INTEGER AS rank
    FROM known
), history AS (
    SELECT report, as_of_hour, department, list({'epoch_hour': epoch_hour, 'rank': rank} ORDER BY epoch_hour) AS ranks
    FROM ranked
    GROUP BY report, as_of_hour, department
), lagging AS (
    SELECT * FROM history
    WHERE len(ranks) = 3 AND ranks[1].rank < ranks[2].rank AND ranks[2].rank < ranks[3].rank
)
SELECT as_of_hour, department, any_value(ranks) FILTER (report = 'published') AS published_ranks,
       any_value(ranks) FILTER (report = 'final') AS final_ranks
FROM lagging
GROUP BY as_of_hour, department
HAVING published_ranks IS DISTINCT FROM final_ranks
