-- Rows and distinct ids per table and calendar date.
SELECT 'fact_transaction_ledger' AS table_name, CAST(posting_date AS DATE) AS event_date,
       COUNT(*) AS rows, COUNT(DISTINCT transaction_ref) AS ids
FROM fact_transaction_ledger GROUP BY 2
UNION ALL
SELECT 'app_activity_logs', CAST(event_timestamp AS DATE), COUNT(*), COUNT(DISTINCT log_id)
FROM app_activity_logs GROUP BY 2
UNION ALL
SELECT 'support_cases', CAST(open_timestamp AS DATE), COUNT(*), COUNT(DISTINCT case_id)
FROM support_cases GROUP BY 2
