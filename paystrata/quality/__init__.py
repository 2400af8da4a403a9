"""Data quality rules, the quality gate between layers, and cross-row and daily checks."""
