SELECT target, rows FROM (@stream_ingest) s WHERE target <> 'rejects' AND rows > 0
