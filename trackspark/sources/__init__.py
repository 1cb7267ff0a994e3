"""Sources and sinks: input tables, GPX documents, ZIP archives, point CSV and enriched tables."""
