"""Readers and writers at the edges of the jobs: landed frames, topics, tables."""
