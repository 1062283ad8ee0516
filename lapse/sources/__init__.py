"""Sources and sinks: database export and import, foreign dump files, JDBC and lake tables."""
