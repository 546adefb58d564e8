-- Features with their churn score: the points of all rules that fire, at most 100, in hundredths.
WITH feats AS (@customer_features),
rules AS (
    SELECT * FROM (VALUES
        ('wire_out_30d', 'above', 5000.0::DOUBLE, 25),
        ('support_cases_30d', 'above', 2.0::DOUBLE, 20),
        ('error_count_30d', 'above', 5.0::DOUBLE, 15),
        ('avg_sentiment', 'below', 0.4::DOUBLE, 20),
        ('active_days_30d', 'below', 5.0::DOUBLE, 20)) AS r(feature, side, bound, points)),
readings AS (
    SELECT customer_id, unnest([
        {'feature': 'wire_out_30d', 'reading': wire_out_30d},
        {'feature': 'support_cases_30d', 'reading': support_cases_30d::DOUBLE},
        {'feature': 'error_count_30d', 'reading': error_count_30d::DOUBLE},
        {'feature': 'avg_sentiment', 'reading': avg_sentiment},
        {'feature': 'active_days_30d', 'reading': active_days_30d::DOUBLE}], recursive := true)
    FROM feats),
totals AS (
    SELECT customer_id, LEAST(100, SUM(points)) AS points
    FROM readings JOIN rules USING (feature)
    WHERE (side = 'above' AND reading > bound) OR (side = 'below' AND reading < bound)
    GROUP BY customer_id)
SELECT feats.*, CAST(COALESCE(totals.points, 0) * 0.01 AS DECIMAL(4, 2)) AS score_dec
FROM feats LEFT JOIN totals ON totals.customer_id IS NOT DISTINCT FROM feats.customer_id
