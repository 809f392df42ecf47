"""Sources and sinks: CSV usage files and stored usage tables."""
