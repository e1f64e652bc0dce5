"""streaming of the pool engine."""
