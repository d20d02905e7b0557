"""Column expressions: JSON variant access, text rendering and fingerprints."""
