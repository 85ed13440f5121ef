"""Structured Streaming ingestion: trip files into the cleaned trip table,
running zone-hour demand, and bike-ride de-duplication.

Each job reads files as they land in a folder, keeps its progress (and any
state) in a checkpoint folder on shared storage, and writes through a sink
that commits each micro-batch once, so a stopped or failed job restarts
where it left off without losing or repeating rows.  No watermark is set:
late rows (an earlier month, a bad clock) are kept, never dropped.
"""
