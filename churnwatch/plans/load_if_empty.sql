SELECT CAST(c AS INTEGER) AS call, c = 1 AS loaded,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM support_cases) AS target_rows
FROM (VALUES (1), (2)) t(c)
