"""Sources and sinks: tables, schema documents and message topics."""
