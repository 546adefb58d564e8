-- Each seed table loaded into an empty target: rows passing the row contract
-- are appended, the others rejected.
SELECT 'dim_customers' AS table_name, true AS loaded,
       CAST(COUNT(*) FILTER (WHERE NOT bad) AS BIGINT) AS rows_appended,
       CAST(COUNT(*) FILTER (WHERE bad) AS BIGINT) AS rows_rejected
FROM (SELECT COALESCE(customer_id IS NULL OR full_name IS NULL OR join_date IS NULL
             OR length(customer_id) > 20 OR length(full_name) > 100 OR length(email) > 100
             OR length(segment) > 30, false) AS bad FROM dim_customers) c
UNION ALL
SELECT 'dim_accounts', true, CAST(COUNT(*) FILTER (WHERE NOT bad) AS BIGINT), CAST(COUNT(*) FILTER (WHERE bad) AS BIGINT)
FROM (SELECT COALESCE(account_id IS NULL OR customer_id IS NULL OR length(account_id) > 20
             OR length(customer_id) > 20 OR length(product_code) > 10 OR length(account_status) > 10, false) AS bad
      FROM dim_accounts) a
UNION ALL
SELECT 'fact_transaction_ledger', true, CAST(COUNT(*) FILTER (WHERE NOT bad) AS BIGINT), CAST(COUNT(*) FILTER (WHERE bad) AS BIGINT)
FROM (SELECT COALESCE(transaction_ref IS NULL OR account_id IS NULL OR posting_date IS NULL OR amount IS NULL
             OR length(transaction_ref) > 20 OR length(account_id) > 20 OR length(transaction_code) > 50
             OR length(merchant_description) > 255 OR length(merchant_category_code) > 10
             OR length(channel_id) > 20, false) AS bad
      FROM fact_transaction_ledger) t
UNION ALL
SELECT 'app_activity_logs', true, CAST(COUNT(*) FILTER (WHERE NOT bad) AS BIGINT), CAST(COUNT(*) FILTER (WHERE bad) AS BIGINT)
FROM (SELECT COALESCE(log_id IS NULL OR customer_id IS NULL OR event_timestamp IS NULL
             OR length(log_id) > 20 OR length(customer_id) > 20 OR length(event_type) > 50
             OR length(device_os) > 20 OR length(page_url) > 255 OR length(error_code) > 20, false) AS bad
      FROM app_activity_logs) l
UNION ALL
SELECT 'support_cases', true, CAST(COUNT(*) FILTER (WHERE NOT bad) AS BIGINT), CAST(COUNT(*) FILTER (WHERE bad) AS BIGINT)
FROM (SELECT COALESCE(case_id IS NULL OR customer_id IS NULL OR open_timestamp IS NULL
             OR length(case_id) > 20 OR length(customer_id) > 20 OR length(channel) > 20
             OR length(category) > 20, false) AS bad
      FROM support_cases) s
