"""DataFrame -> DataFrame building blocks: features, scoring, joins, reports,
metrics, data quality, event codecs, outreach and log search."""
