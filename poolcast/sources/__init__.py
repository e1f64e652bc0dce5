"""sources of the pool engine."""
