"""Data quality checks for incoming dumps: archives, lines, schemas, keys, referential integrity and totals."""
