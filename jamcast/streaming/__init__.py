"""Structured Streaming versions of ingest, minute classes, reject counts and
forecasts.  Each keeps its state in a checkpoint and upserts into stored
tables with latest-wins semantics, so a stop and restart, or a replayed
micro-batch, leaves the final tables unchanged."""
