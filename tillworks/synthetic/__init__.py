"""Synthetic shop data at any scale, for tests and load testing."""
