SELECT CAST(ROW_NUMBER() OVER (ORDER BY event_timestamp DESC, log_id ASC) AS INTEGER) AS rank, *
FROM app_activity_logs WHERE error_code IS NOT NULL ORDER BY rank LIMIT 20
