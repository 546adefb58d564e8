SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_sentiment ASC, customer_id ASC NULLS LAST, full_name ASC NULLS LAST, email ASC NULLS LAST) AS INTEGER) AS rank,
       customer_id, full_name, segment, avg_sentiment, churn_score, support_cases_30d
FROM (@analyst_view) v WHERE risk_class = 'HIGH' AND avg_sentiment < 0.4
ORDER BY rank LIMIT 100
