"""Source tables: declared schemas, scans and file formats."""
