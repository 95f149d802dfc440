"""I/O for input tables, CSV files, updatable tables and shared storage."""
