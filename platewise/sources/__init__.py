"""Readers and writers: typed raw tables, CSV feeds and landed CSV lines."""
