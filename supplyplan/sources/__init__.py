"""Sources and sinks: stored tables, raw uploads and saved state."""
