SELECT CAST(date_trunc('day', created_at) AS TIMESTAMP) AS created_day, segment,
       CAST(COUNT(*) AS BIGINT) AS emails,
       AVG(intervention_score)::DOUBLE AS avg_intervention_score
FROM (@join_interventions_to_customers) j
GROUP BY 1, 2
