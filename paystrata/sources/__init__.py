"""Landing zone sources: file format readers, schema inference and archive restoration."""
