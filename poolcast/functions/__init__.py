"""functions of the pool engine."""
