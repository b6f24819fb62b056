"""Sources and sinks: input tables, archived pages, feed lines and CSV."""
