SELECT term, log_id, tf, doc_len FROM (@search_postings) p
