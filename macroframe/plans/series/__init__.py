"""Jobs that read the download log: series preparation, revision tracking and data quality checks."""
