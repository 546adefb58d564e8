-- App-log rows wrapped in the LOG envelope, explicit nulls, ISO microsecond times.
SELECT log_id,
       json_object('event_type', 'LOG', 'payload', json_object(
           'log_id', log_id, 'customer_id', customer_id, 'event_type', event_type,
           'event_timestamp', strftime(event_timestamp, '%Y-%m-%dT%H:%M:%S.%f'),
           'device_os', device_os, 'page_url', page_url, 'error_code', error_code))::VARCHAR AS value
FROM app_activity_logs
