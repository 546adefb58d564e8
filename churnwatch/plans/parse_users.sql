-- Customer rows from clean USER messages; created_at is the arrival time.
SELECT "offset", "partition",
       json_extract_string(payload_json, '$.customer_id') AS customer_id,
       json_extract_string(payload_json, '$.full_name') AS full_name,
       json_extract_string(payload_json, '$.email') AS email,
       json_extract_string(payload_json, '$.segment') AS segment,
       CASE WHEN regexp_full_match(json_extract_string(payload_json, '$.join_date'), '\d{4}-\d{2}-\d{2}')
            THEN TRY_CAST(json_extract_string(payload_json, '$.join_date') AS DATE) END AS join_date,
       CASE WHEN regexp_full_match(json_extract_string(payload_json, '$.risk_profile_score'),
                                   '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(trim(json_extract_string(payload_json, '$.risk_profile_score')) AS DOUBLE) END AS risk_profile_score,
       CAST(timezone('UTC', "timestamp") AS TIMESTAMP) AS created_at
FROM (@decoded_messages) d
WHERE reason IS NULL AND event_type = 'USER'
