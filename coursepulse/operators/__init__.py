"""DataFrame-to-DataFrame operators: each takes the platform tables and returns a result."""
