SELECT customer_id, CAST(score_dec AS DOUBLE) AS churn_score,
       CASE WHEN score_dec >= 0.70 THEN 'HIGH' WHEN score_dec >= 0.40 THEN 'MEDIUM' ELSE 'LOW' END AS risk_class
FROM (@scored_features) s
