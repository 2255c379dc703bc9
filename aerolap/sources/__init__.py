"""Sources and sinks: Parquet tables, CSV files and text, ZIP archives, snapshots."""
