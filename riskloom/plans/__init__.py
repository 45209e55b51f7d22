"""Jobs over a dataset folder: each reads the raw tables and returns one result."""
