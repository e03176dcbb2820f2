"""A PySpark data lake with bronze, silver and gold layers for EV charge point registers."""

__version__ = "0.1.0"
