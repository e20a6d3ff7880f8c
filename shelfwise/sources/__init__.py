"""I/O for input tables, raw files, versioned outputs and scratch space."""
