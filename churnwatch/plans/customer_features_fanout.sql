-- Per customer: the features as one flat five-table join grouped afterwards,
-- which multiplies each ledger amount by the joined log and case rows.
SELECT c.customer_id,
       CAST(COUNT(DISTINCT t.transaction_ref) AS BIGINT) AS txn_count_30d,
       CAST(COALESCE(SUM(CAST(t.amount AS DECIMAL(18, 2))), 0) AS DOUBLE) AS total_spend_30d,
       CAST(COALESCE(SUM(CASE WHEN t.transaction_code = 'WIRE_OUT' THEN CAST(t.amount AS DECIMAL(18, 2)) END), 0) AS DOUBLE) AS wire_out_30d,
       CAST(COUNT(DISTINCT CASE WHEN l.error_code IS NOT NULL THEN l.log_id END) AS BIGINT) AS error_count_30d,
       CAST(COUNT(DISTINCT s.case_id) AS BIGINT) AS support_cases_30d,
       COALESCE(CAST(SUM(CAST(round(s.sentiment_score * 100) AS BIGINT)) AS DOUBLE)
                / (COUNT(s.sentiment_score) * 100.0)::DOUBLE, 0.5::DOUBLE) AS avg_sentiment,
       CAST(COUNT(DISTINCT CAST(l.event_timestamp AS DATE)) AS BIGINT) AS active_days_30d,
       TIMESTAMP '2026-07-01 00:00:00' AS computed_at
FROM dim_customers c
LEFT JOIN dim_accounts a ON c.customer_id = a.customer_id
LEFT JOIN fact_transaction_ledger t
       ON a.account_id = t.account_id AND t.posting_date >= TIMESTAMP '2026-06-01 00:00:00'
LEFT JOIN app_activity_logs l
       ON c.customer_id = l.customer_id AND l.event_timestamp >= TIMESTAMP '2026-06-01 00:00:00'
LEFT JOIN support_cases s
       ON c.customer_id = s.customer_id AND s.open_timestamp >= TIMESTAMP '2026-06-01 00:00:00'
GROUP BY c.customer_id
