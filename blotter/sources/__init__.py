"""Table readers and writers for Parquet, CSV exports and versioned output folders."""
