"""Gold-layer membership tables: roster changes, history, coverage, counts and extracts."""
