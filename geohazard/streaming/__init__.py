"""Structured Streaming jobs: landing streams, payload ingest and the
streaming lake refresh.  All use file sources with fixed schemas,
checkpoints in the shared checkpoint folder, and ``availableNow`` triggers
so a scheduled run processes what has arrived and stops."""
