-- Messages that do not land: decode rejects, then rows breaking their table's
-- row contract (first failing column in table order).
WITH d AS (@decoded_messages),
checked AS (
    SELECT "offset", "partition", reason AS check_reason FROM (@contract_check) c WHERE NOT valid
    UNION ALL
    SELECT "offset", "partition",
           CASE WHEN log_id IS NULL THEN 'log_id: missing'
                WHEN length(log_id) > 20 THEN 'log_id: longer than 20 characters'
                WHEN customer_id IS NULL THEN 'customer_id: missing'
                WHEN length(customer_id) > 20 THEN 'customer_id: longer than 20 characters'
                WHEN length(event_type) > 50 THEN 'event_type: longer than 50 characters'
                WHEN event_timestamp IS NULL THEN 'event_timestamp: missing'
                WHEN length(device_os) > 20 THEN 'device_os: longer than 20 characters'
                WHEN length(page_url) > 255 THEN 'page_url: longer than 255 characters'
                WHEN length(error_code) > 20 THEN 'error_code: longer than 20 characters'
           END
    FROM (@parse_logs) l
    UNION ALL
    SELECT "offset", "partition",
           CASE WHEN customer_id IS NULL THEN 'customer_id: missing'
                WHEN length(customer_id) > 20 THEN 'customer_id: longer than 20 characters'
                WHEN full_name IS NULL THEN 'full_name: missing'
                WHEN length(full_name) > 100 THEN 'full_name: longer than 100 characters'
                WHEN length(email) > 100 THEN 'email: longer than 100 characters'
                WHEN length(segment) > 30 THEN 'segment: longer than 30 characters'
                WHEN join_date IS NULL THEN 'join_date: missing'
           END
    FROM (@parse_users) u)
SELECT d."offset", d."partition",
       CASE WHEN d.reason IS NOT NULL THEN 'decode' ELSE 'check' END AS stage,
       COALESCE(d.reason, c.check_reason) AS reason, d."value"
FROM d LEFT JOIN checked c ON c."offset" = d."offset" AND c."partition" = d."partition"
WHERE d.reason IS NOT NULL OR c.check_reason IS NOT NULL
