"""Jobs that read and write the lake: ingestion, cleansing, extracts, marts, refresh."""
