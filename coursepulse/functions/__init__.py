"""Column-level helpers: exact means and rounding, calendar labels."""
