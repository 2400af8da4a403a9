"""Table storage: Parquet folders with atomic commits, organized into lakehouse layers."""
