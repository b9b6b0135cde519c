"""Reading, loading, fingerprinting and writing tables."""
