"""Data quality jobs for the API responses, staging table and star schema."""
