SELECT ids.customer_id,
       CAST(COALESCE(k.case_rows, 0) AS BIGINT) AS case_rows,
       f.support_cases_30d, f.avg_sentiment
FROM (SELECT DISTINCT customer_id FROM dim_customers) ids
JOIN (@customer_features) f ON f.customer_id = ids.customer_id
LEFT JOIN (SELECT customer_id, COUNT(*) AS case_rows FROM support_cases
           WHERE open_timestamp >= TIMESTAMP '2026-06-01 00:00:00' GROUP BY customer_id) k
       ON k.customer_id = ids.customer_id
