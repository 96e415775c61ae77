"""Table readers and writers for file systems, the catalog and databases."""
