SELECT CAST(COUNT(*) AS BIGINT) AS emails_sent_today
FROM agent_intervention_log WHERE created_at >= TIMESTAMP '2026-06-30 00:00:00'
