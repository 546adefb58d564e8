-- Every stored message with its type, payload and reject reason.
WITH raw AS (
    SELECT "offset", "partition", "timestamp", "value", try(decode("value")) AS txt
    FROM event_messages),
obj AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                   THEN txt END AS msg
    FROM raw),
parts AS (
    SELECT *,
           CASE WHEN msg IS NULL THEN NULL
                WHEN json_extract(msg, '$.event_type') IS NULL THEN 'TXN'
                ELSE json_extract_string(msg, '$.event_type') END AS event_type,
           CASE WHEN msg IS NULL THEN NULL
                WHEN json_extract(msg, '$.payload') IS NULL THEN CAST(msg AS JSON)
                ELSE json_extract(msg, '$.payload') END AS payload_json
    FROM obj)
SELECT "offset", "partition", "timestamp", "value", event_type, payload_json,
       CASE WHEN msg IS NULL THEN 'bad_json'
            WHEN event_type IS NULL OR event_type NOT IN ('TXN', 'LOG', 'USER') THEN 'unknown_type'
            WHEN json_type(payload_json) <> 'OBJECT' THEN 'bad_payload' END AS reason
FROM parts
