"""Generic DataFrame operators, independent of the charge point domain."""
