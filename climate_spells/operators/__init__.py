"""Series building, run labelling, wave detection, summaries and data-quality checks."""
