-- Ledger, log and customer rows as published envelopes.
SELECT 'TXN' AS event_type,
       json_object('event_type', 'TXN', 'payload', json_object(
           'transaction_ref', transaction_ref, 'account_id', account_id,
           'posting_date', strftime(posting_date, '%Y-%m-%dT%H:%M:%S.%f'),
           'transaction_code', transaction_code, 'amount', amount,
           'merchant_description', merchant_description,
           'merchant_category_code', merchant_category_code, 'channel_id', channel_id))::VARCHAR AS value
FROM fact_transaction_ledger
UNION ALL
SELECT 'LOG', value FROM (@encode_events) e
UNION ALL
SELECT 'USER',
       json_object('event_type', 'USER', 'payload', json_object(
           'customer_id', customer_id, 'full_name', full_name, 'email', email, 'segment', segment,
           'join_date', strftime(join_date, '%Y-%m-%d'),
           'risk_profile_score', risk_profile_score))::VARCHAR
FROM dim_customers
