SELECT p.customer_id, p.full_name, p.churn_score, p.risk_class,
       f.txn_count_30d, f.total_spend_30d, f.wire_out_30d, f.error_count_30d,
       f.support_cases_30d, f.avg_sentiment, f.active_days_30d
FROM (@churn_predictions) p JOIN (@customer_features) f ON p.customer_id = f.customer_id
