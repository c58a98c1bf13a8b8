"""Data I/O: explicit schemas, crash-safe tables, CSV and the shared workspace."""
