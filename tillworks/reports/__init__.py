"""Sales, customer, order and product reports.

All thresholds are exclusive, and orders of every status are included unless a report specifies "completed".
"""
