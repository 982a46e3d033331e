"""Storage layer: versioned sets of Parquet tables and shared scratch space."""
