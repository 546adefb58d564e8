WITH d AS (@decoded_messages),
routed AS (
    SELECT CASE WHEN reason IS NULL AND event_type = 'TXN' THEN 'fact_transaction_ledger'
                WHEN reason IS NULL AND event_type = 'LOG' THEN 'app_activity_logs'
                WHEN reason IS NULL AND event_type = 'USER' THEN 'dim_customers'
                ELSE 'unrouted' END AS route
    FROM d),
routes AS (SELECT * FROM (VALUES ('fact_transaction_ledger'), ('app_activity_logs'),
                                 ('dim_customers'), ('unrouted')) v(route))
SELECT r.route, CAST(COUNT(x.route) AS BIGINT) AS messages
FROM routes r LEFT JOIN routed x ON x.route = r.route
GROUP BY r.route
