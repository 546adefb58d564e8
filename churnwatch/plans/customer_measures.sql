-- Customer metrics by segment and risk class over customers not e-mailed in 7 days.
SELECT segment, risk_class,
       CAST(SUM(CAST(round(churn_score * 1000) AS BIGINT)) AS DOUBLE) / (COUNT(churn_score) * 1000.0)::DOUBLE AS avg_churn_score,
       AVG(txn_count_30d)::DOUBLE AS avg_txn_count,
       AVG(error_count_30d)::DOUBLE AS avg_error_count,
       AVG(support_cases_30d)::DOUBLE AS avg_support_cases,
       AVG(avg_sentiment)::DOUBLE AS avg_sentiment,
       AVG(active_days_30d)::DOUBLE AS avg_active_days,
       CAST(SUM(CAST(total_spend_30d AS DECIMAL(18, 2))) AS DOUBLE) AS total_spend,
       CAST(SUM(CAST(wire_out_30d AS DECIMAL(18, 2))) AS DOUBLE) AS total_wire_out,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customer_count
FROM (@analyst_view) v
WHERE email_sent_7d = false
GROUP BY segment, risk_class
