"""Bronze layer: ingest raw files with lineage metadata and monitor incoming data."""
