"""Streaming jobs: the incremental ingest of landed listings files (:mod:`.ingest`)."""
