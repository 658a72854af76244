"""Sources and sinks: named Parquet tables, raw CSV lines, declared tables, JDBC."""
