"""Data sources and sinks: tables, CSV datasets, JSON payloads, databases and stores."""
