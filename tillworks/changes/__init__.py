"""Bulk changes to the shop tables: loads, copies, purges, updates and merges.

Each job reads from one directory and writes the modified table to another. Jobs are idempotent: the
output depends only on the input, so rerunning after a failure does not drop or duplicate rows.
"""
