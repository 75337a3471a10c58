-- Topic records with their payload decoded and their first fault named.
WITH objects AS (
    SELECT *,
        regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g') AS skeleton,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                AND NOT regexp_matches(skeleton, ',\s*[}\]]|-NaN')
                AND NOT regexp_matches(
                    regexp_replace(skeleton, 'true|false|null|NaN|Infinity', '', 'g'), '[NnIi]')
            THEN payload END AS object
    FROM topic_messages
), fields AS (
    SELECT topic, partition_id, msg_offset, appended_at, payload,
        floor(epoch_us(appended_at) / 1e6)::BIGINT AS appended_sec,
        object IS NOT NULL AS decodes,
        json_extract_string(object, '$.timestamp') AS "timestamp",
        json_extract_string(object, '$.server_id') AS server_id,
        json_extract_string(object, '$.metric') AS metric,
        json_extract_string(object, '$.value') AS value_text
    FROM objects
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                AND "timestamp" >= '0001'
            THEN epoch(try_cast("timestamp" AS TIMESTAMP))::BIGINT END AS ts_sec,
        CASE WHEN regexp_full_match(value_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(value_text AS DOUBLE))
            THEN try_cast(value_text AS DOUBLE) END AS value
    FROM fields
)
SELECT *,
    CASE WHEN NOT decodes THEN 'undecodable'
        WHEN metric IS NULL THEN 'no_metric'
        WHEN metric NOT IN ('cpu', 'mem', 'net', 'disk') THEN 'unknown_metric'
        WHEN server_id IS NULL THEN 'no_server'
        WHEN ts_sec IS NULL THEN 'bad_time'
        WHEN value IS NULL THEN 'bad_value' END AS reason
FROM typed
