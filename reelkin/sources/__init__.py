"""Data I/O: table schemas, CSV ingestion, the warehouse and scratch storage."""
