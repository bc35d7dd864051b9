"""Data quality: constraint checks on staged records, integrity checks on stored tables, and column profiling."""
