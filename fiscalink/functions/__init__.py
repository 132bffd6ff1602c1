"""Column functions for place names and raw cells."""
