"""Structured Streaming jobs: landed-file ingestion, staged-order upserts, dedup, counts.

Every job reads a file-source stream (new files in a folder), keeps its
progress in a checkpoint folder, and writes each micro-batch under
``batch=<id>``. A batch replayed after a failure gets the same id and the same
input, so its folder is rewritten with the same rows: no row is lost or
written twice.
"""
