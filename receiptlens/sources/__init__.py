"""Sources and sinks: CSV feed files, zip archives, stored tables."""
