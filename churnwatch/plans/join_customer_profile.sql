SELECT c.customer_id, c.full_name, c.segment, c.email,
       f.txn_count_30d, f.total_spend_30d, f.wire_out_30d, f.error_count_30d,
       f.support_cases_30d, f.avg_sentiment, f.active_days_30d, f.computed_at
FROM dim_customers c JOIN (@customer_features) f ON c.customer_id = f.customer_id
