"""Data sources and sinks: tables, topics, archives and exported snapshots."""
