"""Storage layer: catalog tables, versioned snapshots, scratch directories and databases."""
