"""The gold layer: revenue, customer and merchant aggregates built from silver."""
