"""Data profiling for sender feeds: field profiles, sketches, samples, drift and unknown layouts."""
