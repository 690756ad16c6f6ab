"""Statistical models trained on and applied to accounting data."""
