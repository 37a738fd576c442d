"""Data sources and sinks: tables, topics, databases and the schema registry."""
