"""Table sources and sinks: files, the Spark catalog, JDBC, literals and TSV snapshots."""
