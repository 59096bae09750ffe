"""Sources and sinks: stored tables, delimited files and delivered feed files."""
