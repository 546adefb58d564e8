SELECT c.customer_id, c.full_name, c.segment, a.account_id, a.product_code,
       a.available_balance, a.account_status
FROM dim_customers c LEFT JOIN dim_accounts a ON c.customer_id = a.customer_id
