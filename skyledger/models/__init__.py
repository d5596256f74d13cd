"""Statistical models of the readings."""
