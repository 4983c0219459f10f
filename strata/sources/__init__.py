"""Sources and sinks: extract readers, CSV and delivery-feed ingestion, table refresh."""
