SELECT customer_id, full_name, email, segment, join_date, risk_profile_score,
       TIMESTAMP '2026-07-01 00:00:00' AS created_at
FROM dim_customers
