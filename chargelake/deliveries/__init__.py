"""Parsing, inspection and incremental loading of publisher files, stored one file per row."""
