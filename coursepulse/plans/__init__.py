"""Multi-stage runs that chain queries and write their outputs."""
