SELECT CAST(ROW_NUMBER() OVER (ORDER BY churn_score DESC, customer_id ASC) AS INTEGER) AS rank,
       customer_id, full_name, segment, email, churn_score
FROM (@retention_candidates) c ORDER BY rank LIMIT 50
