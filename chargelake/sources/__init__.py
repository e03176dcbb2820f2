"""Readers and writers: delimited files, databases, partitioned folders and catalog tables."""
