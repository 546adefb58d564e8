-- One row per document and distinct term, documents keyed by their full row.
SELECT term, log_id, customer_id, event_type, event_timestamp, device_os, page_url, error_code,
       CAST(COUNT(*) AS BIGINT) AS tf, doc_len
FROM (SELECT d.*, unnest(d.toks) AS term FROM (@search_documents) d) x
GROUP BY ALL
