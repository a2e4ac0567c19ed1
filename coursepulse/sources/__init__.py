"""Reading, loading, exporting and merging platform tables."""
