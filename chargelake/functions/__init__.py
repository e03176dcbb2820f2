"""Column expressions. Malformed input returns null instead of raising, regardless of ANSI mode."""
