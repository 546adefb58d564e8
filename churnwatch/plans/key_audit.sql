-- Breaches of the declared keys: duplicated key values and orphan child rows.
SELECT 'dim_customers' AS table_name, 'primary_key' AS check_name,
       CAST((SELECT COUNT(*) FROM (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT) AS violations
UNION ALL SELECT 'dim_accounts', 'primary_key',
       CAST((SELECT COUNT(*) FROM (SELECT account_id FROM dim_accounts WHERE account_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT)
UNION ALL SELECT 'fact_transaction_ledger', 'primary_key',
       CAST((SELECT COUNT(*) FROM (SELECT transaction_ref FROM fact_transaction_ledger WHERE transaction_ref IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT)
UNION ALL SELECT 'app_activity_logs', 'primary_key',
       CAST((SELECT COUNT(*) FROM (SELECT log_id FROM app_activity_logs WHERE log_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT)
UNION ALL SELECT 'support_cases', 'primary_key',
       CAST((SELECT COUNT(*) FROM (SELECT case_id FROM support_cases WHERE case_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT)
UNION ALL SELECT 'agent_intervention_log', 'primary_key',
       CAST((SELECT COUNT(*) FROM (SELECT intervention_id FROM agent_intervention_log WHERE intervention_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT)
UNION ALL SELECT 'dim_customers', 'unique_email',
       CAST((SELECT COUNT(*) FROM (SELECT email FROM dim_customers WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT)
UNION ALL SELECT 'dim_accounts', 'foreign_key',
       CAST((SELECT COUNT(*) FROM dim_accounts c WHERE NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_id = c.customer_id)) AS BIGINT)
UNION ALL SELECT 'fact_transaction_ledger', 'foreign_key',
       CAST((SELECT COUNT(*) FROM fact_transaction_ledger c WHERE NOT EXISTS (SELECT 1 FROM dim_accounts p WHERE p.account_id = c.account_id)) AS BIGINT)
UNION ALL SELECT 'app_activity_logs', 'foreign_key',
       CAST((SELECT COUNT(*) FROM app_activity_logs c WHERE NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_id = c.customer_id)) AS BIGINT)
UNION ALL SELECT 'support_cases', 'foreign_key',
       CAST((SELECT COUNT(*) FROM support_cases c WHERE NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_id = c.customer_id)) AS BIGINT)
UNION ALL SELECT 'agent_intervention_log', 'foreign_key',
       CAST((SELECT COUNT(*) FROM agent_intervention_log c WHERE NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_id = c.customer_id)) AS BIGINT)
