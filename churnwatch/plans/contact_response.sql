-- Activity in the 7 days before and after each contact that is at least 7 days old.
WITH asked AS (
    SELECT *, row_number() OVER () AS nr FROM agent_intervention_log
    WHERE created_at <= TIMESTAMP '2026-06-24 00:00:00'),
acts AS (
    SELECT o.customer_id, l.posting_date AS at, 'txn' AS kind, l.transaction_ref AS what
    FROM fact_transaction_ledger l
    JOIN (SELECT DISTINCT account_id, customer_id FROM dim_accounts) o ON o.account_id = l.account_id
    UNION ALL
    SELECT customer_id, event_timestamp, 'day', CAST(CAST(event_timestamp AS DATE) AS VARCHAR) FROM app_activity_logs
    UNION ALL
    SELECT customer_id, open_timestamp, 'case', case_id FROM support_cases),
near AS (
    SELECT asked.nr, acts.kind, acts.what, acts.at < asked.created_at AS earlier
    FROM asked JOIN acts ON acts.customer_id = asked.customer_id
     AND acts.at >= asked.created_at - INTERVAL 7 DAY AND acts.at < asked.created_at + INTERVAL 7 DAY),
counts AS (
    SELECT nr,
           COUNT(DISTINCT what) FILTER (WHERE kind = 'txn' AND earlier) AS txns_before,
           COUNT(DISTINCT what) FILTER (WHERE kind = 'txn' AND NOT earlier) AS txns_after,
           COUNT(DISTINCT what) FILTER (WHERE kind = 'day' AND earlier) AS active_days_before,
           COUNT(DISTINCT what) FILTER (WHERE kind = 'day' AND NOT earlier) AS active_days_after,
           COUNT(DISTINCT what) FILTER (WHERE kind = 'case' AND earlier) AS cases_before,
           COUNT(DISTINCT what) FILTER (WHERE kind = 'case' AND NOT earlier) AS cases_after
    FROM near GROUP BY nr)
SELECT intervention_id, customer_id, churn_score, created_at,
       COALESCE(txns_before, 0) AS txns_before, COALESCE(txns_after, 0) AS txns_after,
       COALESCE(active_days_before, 0) AS active_days_before, COALESCE(active_days_after, 0) AS active_days_after,
       COALESCE(cases_before, 0) AS cases_before, COALESCE(cases_after, 0) AS cases_after
FROM asked LEFT JOIN counts USING (nr)
