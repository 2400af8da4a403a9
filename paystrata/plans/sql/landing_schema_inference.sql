{{inferred_fields}}
