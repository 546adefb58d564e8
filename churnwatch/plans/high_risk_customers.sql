SELECT CAST(ROW_NUMBER() OVER (ORDER BY churn_score DESC, customer_id ASC NULLS LAST, full_name ASC NULLS LAST, email ASC NULLS LAST) AS INTEGER) AS rank,
       customer_id, full_name, segment, churn_score, email_sent_7d
FROM (@analyst_view) v WHERE risk_class = 'HIGH'
ORDER BY rank LIMIT 100
