"""Exports of the merged listings for reporting and mapping tools."""
