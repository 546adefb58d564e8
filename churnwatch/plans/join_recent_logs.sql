SELECT ids.customer_id,
       CAST(COALESCE(l.log_rows, 0) AS BIGINT) AS log_rows,
       f.error_count_30d, f.active_days_30d
FROM (SELECT DISTINCT customer_id FROM dim_customers) ids
JOIN (@customer_features) f ON f.customer_id = ids.customer_id
LEFT JOIN (SELECT customer_id, COUNT(*) AS log_rows FROM app_activity_logs
           WHERE event_timestamp >= TIMESTAMP '2026-06-01 00:00:00' GROUP BY customer_id) l
       ON l.customer_id = ids.customer_id
