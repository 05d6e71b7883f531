"""DataFrame-to-DataFrame operators: delivery resolution, enrichment, reports, statistics,
data quality, station graphs and learned models."""
