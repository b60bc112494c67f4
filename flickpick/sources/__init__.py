"""Sources and sinks: stored tables, raw feed text, zip archives and split files."""
