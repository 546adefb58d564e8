-- Run 1: one intervention per capped candidate, id from md5 of customer and run.
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-'
         || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS intervention_id,
       customer_id, churn_score, completion AS generated_email,
       TIMESTAMP '2026-07-01 00:00:00' AS created_at
FROM (SELECT d.*, md5('retention:' || d.customer_id || ':1') AS h FROM (@drafted_candidates) d) x
