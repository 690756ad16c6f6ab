"""Read raw accounting data and write tables."""
