-- BM25 (k1 = 1.2, b = 0.75) for the query 'ERR timeout 503', top 10.
WITH docs AS (@search_documents),
stats AS (SELECT COUNT(*)::DOUBLE AS n, AVG(doc_len)::DOUBLE AS avgdl FROM docs),
hits AS (SELECT * FROM (@search_postings) p WHERE term IN ('err', 'timeout', '503')),
freq AS (SELECT term, COUNT(*)::DOUBLE AS df FROM hits GROUP BY term),
scored AS (
    SELECT h.log_id, h.customer_id, h.event_type, h.event_timestamp, h.device_os, h.page_url,
           h.error_code,
           SUM(ln(1 + (s.n - f.df + 0.5) / (f.df + 0.5)) * h.tf * 2.2
               / (h.tf + 1.2 * (0.25 + 0.75 * h.doc_len / s.avgdl))) AS score
    FROM hits h JOIN freq f ON h.term = f.term, stats s
    GROUP BY ALL)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY round(score, 6) DESC, event_timestamp DESC, log_id ASC) AS INTEGER) AS rank,
       log_id, customer_id, event_type, event_timestamp, device_os, page_url, error_code, score
FROM scored ORDER BY rank LIMIT 10
