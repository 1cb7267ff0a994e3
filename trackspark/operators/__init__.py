"""DataFrame operators of the pipeline: points, enrichment, summary, filters and reports."""
