"""Small NumPy routines that Spark tasks run on one bounded group of rows."""
