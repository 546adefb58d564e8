WITH f AS (@customer_features),
n AS (SELECT COUNT(*) AS rows FROM f),
hits AS (
    SELECT 'large_wires' AS rule, COUNT(*) FILTER (WHERE wire_out_30d > 5000) AS customers FROM f
    UNION ALL SELECT 'many_cases', COUNT(*) FILTER (WHERE support_cases_30d > 2) FROM f
    UNION ALL SELECT 'unhappy_cases', COUNT(*) FILTER (WHERE avg_sentiment < 0.4) FROM f
    UNION ALL SELECT 'many_errors', COUNT(*) FILTER (WHERE error_count_30d > 5) FROM f
    UNION ALL SELECT 'low_activity', COUNT(*) FILTER (WHERE active_days_30d < 5) FROM f)
SELECT rule, CAST(customers AS BIGINT) AS customers,
       CASE WHEN n.rows > 0 THEN customers::DOUBLE / n.rows END AS share
FROM hits, n
