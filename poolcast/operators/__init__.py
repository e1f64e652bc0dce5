"""operators of the pool engine."""
