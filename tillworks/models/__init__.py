"""ML models for customer behaviour, demand and statement run times. Each is trained only on rows before a cutoff."""
