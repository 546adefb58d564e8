SELECT segment, risk_class, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(SUM(CASE WHEN email_sent_7d THEN 1 ELSE 0 END) AS BIGINT) AS contacted_7d,
       SUM(CASE WHEN email_sent_7d THEN 1 ELSE 0 END)::DOUBLE / COUNT(*) AS contacted_share
FROM (@analyst_view) v
GROUP BY segment, risk_class
