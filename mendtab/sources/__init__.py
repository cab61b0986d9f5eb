"""Sources and sinks: Parquet table sets, CSV files and manifests, cleaned CSV output."""
