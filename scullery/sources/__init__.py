"""Data sources and sinks: the paginated API, the raw layer, table stores and databases."""
