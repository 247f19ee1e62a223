"""Pure-Python reference implementations used to verify the Spark jobs, written for clarity rather than speed."""
