"""Input table schemas and readers, and the parser for the collector's raw JSON lines."""
