"""Database health reports from monitoring logs: size, dead row versions, slow statements, locks and index usage.

The logs have at-least-once delivery. Each report deduplicates on only the columns it needs, so
duplicates are dropped map-side before the shuffle.
"""
