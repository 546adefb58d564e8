-- The table each message lands in under the row contracts, or rejects.
WITH t AS (@parse_transactions), l AS (@parse_logs), u AS (@parse_users), d AS (@decoded_messages)
SELECT d."offset", d."partition",
       CASE WHEN d.reason IS NOT NULL THEN 'rejects'
            WHEN d.event_type = 'TXN' THEN
                CASE WHEN t.transaction_ref IS NULL OR t.account_id IS NULL OR t.posting_date IS NULL
                          OR t.amount IS NULL OR length(t.transaction_ref) > 20 OR length(t.account_id) > 20
                     THEN 'rejects' ELSE 'fact_transaction_ledger' END
            WHEN d.event_type = 'LOG' THEN
                CASE WHEN l.log_id IS NULL OR l.customer_id IS NULL OR l.event_timestamp IS NULL
                          OR length(l.log_id) > 20 OR length(l.customer_id) > 20
                          OR length(l.event_type) > 50 OR length(l.device_os) > 20
                          OR length(l.page_url) > 255 OR length(l.error_code) > 20
                     THEN 'rejects' ELSE 'app_activity_logs' END
            ELSE
                CASE WHEN u.customer_id IS NULL OR u.full_name IS NULL OR u.join_date IS NULL
                          OR length(u.customer_id) > 20 OR length(u.full_name) > 100
                          OR length(u.email) > 100 OR length(u.segment) > 30
                     THEN 'rejects' ELSE 'dim_customers' END
       END AS target
FROM d
LEFT JOIN t ON t."offset" = d."offset" AND t."partition" = d."partition"
LEFT JOIN l ON l."offset" = d."offset" AND l."partition" = d."partition"
LEFT JOIN u ON u."offset" = d."offset" AND u."partition" = d."partition"
