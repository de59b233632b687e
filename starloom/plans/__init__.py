"""Jobs that write data: dump ingestion, table maintenance and exports."""
