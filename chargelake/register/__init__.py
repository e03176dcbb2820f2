"""Schemas, merge logic and value parsing for the charge point registers."""
