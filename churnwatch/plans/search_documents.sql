-- Distinct corpus rows with their token lists.
SELECT d.*, regexp_extract_all(lower(d.error_code), '[a-z0-9]+') AS toks,
       CAST(len(regexp_extract_all(lower(d.error_code), '[a-z0-9]+')) AS BIGINT) AS doc_len
FROM (SELECT DISTINCT * FROM (@error_log_corpus) c) d
