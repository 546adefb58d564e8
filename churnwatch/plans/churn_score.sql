SELECT customer_id, CAST(score_dec AS DOUBLE) AS churn_score FROM (@scored_features) s
