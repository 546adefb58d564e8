-- HIGH now, and not HIGH at 2026-06-24 from the fact rows dated up to then.
WITH owners AS (SELECT DISTINCT account_id, customer_id FROM dim_accounts),
prev_led AS (
    SELECT o.customer_id,
           SUM(CASE WHEN t.transaction_code = 'WIRE_OUT' THEN CAST(t.amount AS DECIMAL(18, 2)) ELSE 0 END) AS wire
    FROM fact_transaction_ledger t JOIN owners o ON t.account_id = o.account_id
    WHERE t.posting_date >= TIMESTAMP '2026-05-25 00:00:00' AND t.posting_date <= TIMESTAMP '2026-06-24 00:00:00'
    GROUP BY o.customer_id),
prev_lg AS (
    SELECT customer_id,
           COUNT(DISTINCT CASE WHEN error_code IS NOT NULL THEN log_id END) AS errors,
           COUNT(DISTINCT CAST(event_timestamp AS DATE)) AS days
    FROM app_activity_logs
    WHERE event_timestamp >= TIMESTAMP '2026-05-25 00:00:00' AND event_timestamp <= TIMESTAMP '2026-06-24 00:00:00'
    GROUP BY customer_id),
prev_cs AS (
    SELECT customer_id, COUNT(DISTINCT case_id) AS cases,
           SUM(CAST(round(sentiment_score * 100) AS BIGINT)) AS units, COUNT(sentiment_score) AS n
    FROM support_cases
    WHERE open_timestamp >= TIMESTAMP '2026-05-25 00:00:00' AND open_timestamp <= TIMESTAMP '2026-06-24 00:00:00'
    GROUP BY customer_id),
prev AS (
    SELECT ids.customer_id,
           (CASE WHEN COALESCE(l.wire, 0) > 5000 THEN 25 ELSE 0 END)
         + (CASE WHEN COALESCE(c.cases, 0) > 2 THEN 20 ELSE 0 END)
         + (CASE WHEN COALESCE(c.n, 0) > 0 AND c.units < 40 * c.n THEN 20 ELSE 0 END)
         + (CASE WHEN COALESCE(g.errors, 0) > 5 THEN 15 ELSE 0 END)
         + (CASE WHEN COALESCE(g.days, 0) < 5 THEN 20 ELSE 0 END) AS points
    FROM (SELECT DISTINCT customer_id FROM dim_customers) ids
    LEFT JOIN prev_led l ON l.customer_id = ids.customer_id
    LEFT JOIN prev_lg g ON g.customer_id = ids.customer_id
    LEFT JOIN prev_cs c ON c.customer_id = ids.customer_id),
now_high AS (SELECT DISTINCT customer_id, churn_score FROM (@churn_predictions) p WHERE risk_class = 'HIGH')
SELECT h.customer_id,
       CASE WHEN p.points IS NULL THEN NULL WHEN p.points >= 70 THEN 'HIGH'
            WHEN p.points >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS previous_class,
       h.churn_score
FROM now_high h LEFT JOIN prev p ON p.customer_id = h.customer_id
WHERE p.points IS NULL OR p.points < 70
