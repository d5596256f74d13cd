"""Analytical reports over the readings."""
