-- The 20 busiest keys per (table, key column) with their share of the rows.
WITH counted AS (
    SELECT 'fact_transaction_ledger' AS table_name, 'account_id' AS key_column, account_id AS key,
           COUNT(*) AS rows, COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM fact_transaction_ledger) AS share
    FROM fact_transaction_ledger GROUP BY account_id
    UNION ALL
    SELECT 'app_activity_logs', 'customer_id', customer_id, COUNT(*),
           COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM app_activity_logs)
    FROM app_activity_logs GROUP BY customer_id
    UNION ALL
    SELECT 'support_cases', 'customer_id', customer_id, COUNT(*),
           COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM support_cases)
    FROM support_cases GROUP BY customer_id
    UNION ALL
    SELECT 'agent_intervention_log', 'customer_id', customer_id, COUNT(*),
           COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM agent_intervention_log)
    FROM agent_intervention_log GROUP BY customer_id
    UNION ALL
    SELECT 'dim_accounts', 'customer_id', customer_id, COUNT(*),
           COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM dim_accounts)
    FROM dim_accounts GROUP BY customer_id),
ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY table_name ORDER BY rows DESC, key ASC NULLS LAST) AS INTEGER) AS rank
    FROM counted)
SELECT table_name, key_column, rank, key, CAST(rows AS BIGINT) AS rows, share
FROM ranked WHERE rank <= 20
