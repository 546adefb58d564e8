-- One row per prediction: score to 3 places, features, latest contact in 7 days.
SELECT c.customer_id, c.full_name, c.segment, c.email,
       CAST(ROUND(s.score_dec, 3) AS DOUBLE) AS churn_score,
       CASE WHEN s.score_dec >= 0.70 THEN 'HIGH' WHEN s.score_dec >= 0.40 THEN 'MEDIUM' ELSE 'LOW' END AS risk_class,
       s.computed_at,
       s.txn_count_30d, s.total_spend_30d, s.wire_out_30d, s.error_count_30d,
       s.support_cases_30d, s.avg_sentiment, s.active_days_30d,
       (li.last_created_at IS NOT NULL) AS email_sent_7d,
       li.last_created_at AS email_sent_at
FROM dim_customers c
JOIN (@scored_features) s ON c.customer_id = s.customer_id
LEFT JOIN (@last_intervention) li ON li.customer_id = c.customer_id
