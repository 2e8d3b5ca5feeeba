"""Readers and writers: delimited logs, dictionary files and record shards."""
