"""Export-file scanning and ingestion, and table reads and writes."""
