"""Dashboard datasets: read models, charts, filters and downloads."""
