"""Data sources and sinks: landing zones, the drop archive, lake tables and SQL warehouses."""
