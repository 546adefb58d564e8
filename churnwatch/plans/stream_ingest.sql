WITH m AS (@landed_messages),
targets AS (SELECT * FROM (VALUES ('fact_transaction_ledger'), ('app_activity_logs'),
                                  ('dim_customers'), ('rejects')) v(target))
SELECT x.target, CAST(COUNT(m.target) AS BIGINT) AS rows
FROM targets x LEFT JOIN m ON m.target = x.target
GROUP BY x.target
