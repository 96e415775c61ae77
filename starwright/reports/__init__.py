"""Sales reports for the data warehouse."""
