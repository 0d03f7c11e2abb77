"""Sources and sinks: raw collection scans, JSON array files and JDBC."""
