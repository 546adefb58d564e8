"""Column-level helpers: reporting time and windows, exact arithmetic, text."""
