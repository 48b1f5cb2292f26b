"""Data sources and sinks: tables, topics, CSV files and the shared work directory."""
