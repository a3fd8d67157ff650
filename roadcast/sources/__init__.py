"""Readers and writers at the edges: tables, topic, hash store, work folders."""
