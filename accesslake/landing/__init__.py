"""Inspection and compaction of the streaming ingest landing folder."""
