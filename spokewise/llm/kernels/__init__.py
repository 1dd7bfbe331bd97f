"""NumPy routines that a task applies to one bounded chunk of rows at a time."""
