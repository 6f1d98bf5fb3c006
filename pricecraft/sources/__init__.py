"""Readers and writers: declared schemas, drops, the sales master, curves."""
