SELECT poll_id, polled_at,
       [try_cast(regexp_extract(entry -> '$.id', '^-?\d+$') AS BIGINT) FOR entry IN entries] AS ids,
       [try_cast(regexp_extract(entry -> '$.date', '^-?\d+$') AS BIGINT) FOR entry IN entries] AS dates,
       ((doc -> '$.success')::VARCHAR = 'true' AND json_type(doc, '$.logs') = 'ARRAY'
           AND list_count(ids) + list_count(dates) = 2 * len(entries)) IS TRUE AS usable
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS doc, json_extract(doc, '$.logs[*]') AS entries
    FROM log_listings
)
