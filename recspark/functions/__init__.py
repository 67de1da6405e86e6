"""Column-expression helpers (all JVM-side built-ins, no Python per row)."""
