SELECT "offset", "partition",
       json_extract_string(payload_json, '$.log_id') AS log_id,
       json_extract_string(payload_json, '$.customer_id') AS customer_id,
       json_extract_string(payload_json, '$.event_type') AS event_type,
       CASE WHEN regexp_full_match(json_extract_string(payload_json, '$.event_timestamp'),
                                   '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN TRY_CAST(replace(json_extract_string(payload_json, '$.event_timestamp'), 'T', ' ') AS TIMESTAMP)
       END AS event_timestamp,
       json_extract_string(payload_json, '$.device_os') AS device_os,
       json_extract_string(payload_json, '$.page_url') AS page_url,
       json_extract_string(payload_json, '$.error_code') AS error_code
FROM (@decoded_messages) d
WHERE reason IS NULL AND event_type = 'LOG'
