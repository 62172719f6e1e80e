"""Schema definitions, readers, writers and stored tables."""
