"""Data quality checks for the registers: invalid data, its publishers and the merge's impact."""
