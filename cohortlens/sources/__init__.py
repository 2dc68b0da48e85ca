"""Table schemas, loaders and file outputs."""
