"""Data sources and sinks: warehouse tables, files, streams and scratch storage."""
