-- One prediction per customer row.
SELECT c.customer_id, c.full_name, c.segment, c.email,
       CAST(s.score_dec AS DOUBLE) AS churn_score,
       CASE WHEN s.score_dec >= 0.70 THEN 'HIGH' WHEN s.score_dec >= 0.40 THEN 'MEDIUM' ELSE 'LOW' END AS risk_class,
       s.computed_at
FROM dim_customers c JOIN (@scored_features) s ON c.customer_id = s.customer_id
