-- For each support case, the five best of the customer's own earlier error logs by BM25.
WITH docs AS (SELECT *, row_number() OVER () AS doc FROM (@search_documents) d),
stats AS (SELECT COUNT(*)::DOUBLE AS n, AVG(doc_len)::DOUBLE AS avgdl FROM docs),
posts AS (SELECT doc, term, COUNT(*)::DOUBLE AS tf FROM (SELECT doc, unnest(toks) AS term FROM docs) x GROUP BY ALL),
freq AS (SELECT term, COUNT(*)::DOUBLE AS df FROM posts GROUP BY term),
asked AS (
    SELECT *, row_number() OVER () AS nr
    FROM (SELECT DISTINCT case_id, customer_id, open_timestamp, transcript_text FROM support_cases
          WHERE transcript_text IS NOT NULL) q),
words AS (SELECT DISTINCT nr, unnest(regexp_extract_all(lower(transcript_text), '[a-z0-9]+')) AS term FROM asked),
scored AS (
    SELECT a.nr, d.doc,
           SUM(ln(1 + (s.n - f.df + 0.5) / (f.df + 0.5)) * p.tf * 2.2
               / (p.tf + 1.2 * (0.25 + 0.75 * d.doc_len / s.avgdl))) AS score
    FROM asked a JOIN docs d ON d.customer_id = a.customer_id AND CAST(d.event_timestamp AS TIMESTAMP) <= a.open_timestamp
    JOIN words w ON w.nr = a.nr JOIN posts p ON p.doc = d.doc AND p.term = w.term
    JOIN freq f ON f.term = w.term, stats s
    GROUP BY a.nr, d.doc),
ranked AS (
    SELECT a.case_id, a.customer_id, a.open_timestamp,
           CAST(row_number() OVER (PARTITION BY nr ORDER BY round(score, 6) DESC, event_timestamp DESC,
                                   log_id, error_code) AS INTEGER) AS rank,
           log_id, event_timestamp, error_code, score
    FROM scored JOIN asked a USING (nr) JOIN docs USING (doc))
SELECT * FROM ranked WHERE rank <= 5
