"""Sources and sinks: record tables, the raw CSV drop, Parquet output."""
