SELECT p.customer_id, p.full_name, p.churn_score,
       (li.last_created_at IS NOT NULL) AS email_sent_7d, li.last_created_at AS email_sent_at
FROM (@churn_predictions) p LEFT JOIN (@last_intervention) li ON p.customer_id = li.customer_id
