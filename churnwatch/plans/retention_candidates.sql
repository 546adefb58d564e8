-- HIGH customers outside the cooldown; one row per id, lowest name then e-mail.
SELECT customer_id, full_name, segment, email, churn_score FROM (
    SELECT p.*, ROW_NUMBER() OVER (PARTITION BY customer_id
                                   ORDER BY full_name ASC NULLS LAST, email ASC NULLS LAST,
                                            segment ASC NULLS LAST) AS pick
    FROM (@cooldown_anti_join) p WHERE risk_class = 'HIGH') x
WHERE pick = 1
