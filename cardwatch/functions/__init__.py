"""Column-expression helpers: strict JSON, ISO timestamps, geography and money."""
