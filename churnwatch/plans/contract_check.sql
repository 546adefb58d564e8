-- Parsed transactions with the first column (in table order) that breaks the
-- ledger's row contract.
SELECT t.* EXCLUDE (reason), reason IS NULL AS valid, reason
FROM (
    SELECT p.*,
           CASE WHEN transaction_ref IS NULL THEN 'transaction_ref: missing'
                WHEN length(transaction_ref) > 20 THEN 'transaction_ref: longer than 20 characters'
                WHEN account_id IS NULL THEN 'account_id: missing'
                WHEN length(account_id) > 20 THEN 'account_id: longer than 20 characters'
                WHEN posting_date IS NULL THEN 'posting_date: missing'
                WHEN length(transaction_code) > 50 THEN 'transaction_code: longer than 50 characters'
                WHEN amount IS NULL THEN 'amount: missing'
                WHEN length(merchant_description) > 255 THEN 'merchant_description: longer than 255 characters'
                WHEN length(merchant_category_code) > 10 THEN 'merchant_category_code: longer than 10 characters'
                WHEN length(channel_id) > 20 THEN 'channel_id: longer than 20 characters'
           END AS reason
    FROM (@parse_transactions) p) t
