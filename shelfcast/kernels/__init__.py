"""NumPy routines that run inside Spark tasks, on rows that Spark has grouped and ordered."""
