-- Weekly scores: every window computed on its own from the rows known at its end.
WITH weeks AS (
    SELECT unnest(generate_series(TIMESTAMP '2026-05-06', TIMESTAMP '2026-07-01', INTERVAL 7 DAY)) AS t),
bounds AS (
    SELECT t, t - INTERVAL 30 DAY AS opens,
           CASE WHEN t = TIMESTAMP '2026-07-01' THEN TIMESTAMP '9999-01-01' ELSE t END AS closes
    FROM weeks),
who AS (SELECT DISTINCT customer_id FROM dim_customers),
wires AS (
    SELECT b.t, o.customer_id, SUM(CAST(l.amount AS DECIMAL(18, 2))) AS total
    FROM bounds b
    JOIN fact_transaction_ledger l ON l.posting_date BETWEEN b.opens AND b.closes
    JOIN (SELECT DISTINCT account_id, customer_id FROM dim_accounts) o ON o.account_id = l.account_id
    WHERE l.transaction_code = 'WIRE_OUT' GROUP BY ALL),
apps AS (
    SELECT b.t, a.customer_id, COUNT(DISTINCT a.log_id) FILTER (WHERE a.error_code IS NOT NULL) AS errors,
           COUNT(DISTINCT CAST(a.event_timestamp AS DATE)) AS days
    FROM bounds b JOIN app_activity_logs a ON a.event_timestamp BETWEEN b.opens AND b.closes GROUP BY ALL),
desk AS (
    SELECT b.t, c.customer_id, COUNT(DISTINCT c.case_id) AS cases,
           SUM(CAST(round(c.sentiment_score * 100) AS BIGINT)) AS hundredths, COUNT(c.sentiment_score) AS rated
    FROM bounds b JOIN support_cases c ON c.open_timestamp BETWEEN b.opens AND b.closes GROUP BY ALL),
scores AS (
    SELECT w.t, who.customer_id,
           25 * COALESCE(wires.total > 5000, false)::INT + 20 * COALESCE(desk.cases > 2, false)::INT
         + 20 * COALESCE(desk.hundredths < 40 * desk.rated, false)::INT
         + 15 * COALESCE(apps.errors > 5, false)::INT + 20 * (COALESCE(apps.days, 0) < 5)::INT AS points
    FROM weeks w CROSS JOIN who
    LEFT JOIN wires ON wires.t = w.t AND wires.customer_id = who.customer_id
    LEFT JOIN apps ON apps.t = w.t AND apps.customer_id = who.customer_id
    LEFT JOIN desk ON desk.t = w.t AND desk.customer_id = who.customer_id),
classed AS (
    SELECT *, CASE WHEN points >= 70 THEN 'HIGH' WHEN points >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS risk_class
    FROM scores)
SELECT t AS reporting_time, customer_id, points / 100.0::DOUBLE AS churn_score, risk_class,
       LAG(risk_class) OVER (PARTITION BY customer_id ORDER BY t) AS previous_class
FROM classed
