"""plans of the pool engine."""
