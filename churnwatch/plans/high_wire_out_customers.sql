SELECT CAST(ROW_NUMBER() OVER (ORDER BY wire_out_30d DESC, customer_id ASC NULLS LAST, full_name ASC NULLS LAST, email ASC NULLS LAST) AS INTEGER) AS rank,
       customer_id, full_name, segment, wire_out_30d, churn_score, risk_class
FROM (@analyst_view) v
ORDER BY rank LIMIT 50
