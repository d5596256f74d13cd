"""Batch load plans: from API responses through staging into the star schema."""
