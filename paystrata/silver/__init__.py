"""The silver layer: one typed, validated row per key, maintained through upserts."""
