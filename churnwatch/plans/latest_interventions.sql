SELECT CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, intervention_id ASC) AS INTEGER) AS rank, *
FROM agent_intervention_log ORDER BY rank LIMIT 50
