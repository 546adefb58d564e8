-- The drafting instruction per candidate, with the score to two decimals.
SELECT customer_id,
       CAST(CAST(ROUND(CAST(churn_score AS DECIMAL(20, 10)), 2) AS DECIMAL(20, 2)) AS VARCHAR) AS score_text,
       'Write a warm, empathetic retention e-mail of at most three sentences to ' || full_name
         || ', a ' || segment || ' customer whose churn risk score is '
         || CAST(CAST(ROUND(CAST(churn_score AS DECIMAL(20, 10)), 2) AS DECIMAL(20, 2)) AS VARCHAR)
         || '. Acknowledge their situation, offer one concrete benefit that suits them, '
         || 'and sign it as Customer Success.' AS prompt
FROM (@retention_candidates) c
