"""Routine back-office reports and data fixes, each a short named query on a data directory."""
