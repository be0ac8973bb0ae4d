"""Table operators that carry a rule of their own, built from DataFrame operations."""
