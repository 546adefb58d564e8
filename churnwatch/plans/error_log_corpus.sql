SELECT log_id, customer_id, event_type,
       strftime(event_timestamp, '%Y-%m-%d %H:%M:%S.%g') AS event_timestamp,
       device_os, page_url, error_code
FROM app_activity_logs WHERE error_code IS NOT NULL
