"""Jobs: ingestion, presentation tables, analysis."""
