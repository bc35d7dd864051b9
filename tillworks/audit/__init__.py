"""Audit trail analysis: user activity, field-level changes and consistency checks."""
