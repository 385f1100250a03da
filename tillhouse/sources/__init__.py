"""Data sources and storage: files, databases, key-value exports and data lake tables."""
