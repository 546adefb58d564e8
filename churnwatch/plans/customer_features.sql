-- Per customer: 30-day features, each source aggregated on its own.
WITH ids AS (SELECT DISTINCT customer_id FROM dim_customers),
owners AS (SELECT DISTINCT account_id, customer_id FROM dim_accounts),
led AS (
    SELECT o.customer_id,
           COUNT(DISTINCT t.transaction_ref) AS txn_count_30d,
           SUM(CAST(t.amount AS DECIMAL(18, 2))) AS spend,
           SUM(CASE WHEN t.transaction_code = 'WIRE_OUT' THEN CAST(t.amount AS DECIMAL(18, 2)) ELSE 0 END) AS wire
    FROM fact_transaction_ledger t JOIN owners o ON t.account_id = o.account_id
    WHERE t.posting_date >= TIMESTAMP '2026-06-01 00:00:00'
    GROUP BY o.customer_id),
lg AS (
    SELECT customer_id,
           COUNT(DISTINCT CASE WHEN error_code IS NOT NULL THEN log_id END) AS error_count_30d,
           COUNT(DISTINCT CAST(event_timestamp AS DATE)) AS active_days_30d
    FROM app_activity_logs
    WHERE event_timestamp >= TIMESTAMP '2026-06-01 00:00:00'
    GROUP BY customer_id),
cs AS (
    SELECT customer_id,
           COUNT(DISTINCT case_id) AS support_cases_30d,
           CAST(SUM(CAST(round(sentiment_score * 100) AS BIGINT)) AS DOUBLE)
               / (COUNT(sentiment_score) * 100.0)::DOUBLE AS mean_sentiment
    FROM support_cases
    WHERE open_timestamp >= TIMESTAMP '2026-06-01 00:00:00'
    GROUP BY customer_id)
SELECT ids.customer_id,
       CAST(COALESCE(led.txn_count_30d, 0) AS BIGINT) AS txn_count_30d,
       CAST(COALESCE(led.spend, 0) AS DOUBLE) AS total_spend_30d,
       CAST(COALESCE(led.wire, 0) AS DOUBLE) AS wire_out_30d,
       CAST(COALESCE(lg.error_count_30d, 0) AS BIGINT) AS error_count_30d,
       CAST(COALESCE(cs.support_cases_30d, 0) AS BIGINT) AS support_cases_30d,
       COALESCE(cs.mean_sentiment, 0.5::DOUBLE) AS avg_sentiment,
       CAST(COALESCE(lg.active_days_30d, 0) AS BIGINT) AS active_days_30d,
       TIMESTAMP '2026-07-01 00:00:00' AS computed_at
FROM ids
LEFT JOIN led ON led.customer_id = ids.customer_id
LEFT JOIN lg ON lg.customer_id = ids.customer_id
LEFT JOIN cs ON cs.customer_id = ids.customer_id
