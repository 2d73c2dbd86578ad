"""Sources and sinks: declared-schema readers, the fiscal calendar, CSV
ingest/export and the versioned table store."""
