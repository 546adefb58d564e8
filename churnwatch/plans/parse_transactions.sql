-- Ledger rows from clean TXN messages: blank-if-null text cut to length,
-- ISO times, numeric or decimal-text amounts.
SELECT "offset", "partition",
       json_extract_string(payload_json, '$.transaction_ref') AS transaction_ref,
       json_extract_string(payload_json, '$.account_id') AS account_id,
       CASE WHEN regexp_full_match(json_extract_string(payload_json, '$.posting_date'),
                                   '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN TRY_CAST(replace(json_extract_string(payload_json, '$.posting_date'), 'T', ' ') AS TIMESTAMP)
       END AS posting_date,
       substr(COALESCE(json_extract_string(payload_json, '$.transaction_code'), ''), 1, 50) AS transaction_code,
       CASE WHEN regexp_full_match(json_extract_string(payload_json, '$.amount'),
                                   '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(trim(json_extract_string(payload_json, '$.amount')) AS DOUBLE) END AS amount,
       substr(COALESCE(json_extract_string(payload_json, '$.merchant_description'), ''), 1, 255) AS merchant_description,
       substr(COALESCE(json_extract_string(payload_json, '$.merchant_category_code'), ''), 1, 10) AS merchant_category_code,
       substr(COALESCE(json_extract_string(payload_json, '$.channel_id'), ''), 1, 20) AS channel_id
FROM (@decoded_messages) d
WHERE reason IS NULL AND event_type = 'TXN'
