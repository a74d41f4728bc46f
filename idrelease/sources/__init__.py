"""Column metadata, table discovery, stacking and stored tables."""
