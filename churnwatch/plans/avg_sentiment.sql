SELECT customer_id, avg_sentiment FROM (@customer_features) f
