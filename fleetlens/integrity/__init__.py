"""Foreign key and check constraint validation, and cascading delete analysis."""
