"""Sources and sinks: Parquet inputs, delimited text, catalog tables and JDBC."""
