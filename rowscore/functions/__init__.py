"""Column-level helpers: JSON kinds, time, URLs and text."""
