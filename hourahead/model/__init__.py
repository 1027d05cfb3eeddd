"""NumPy model computations that Spark tasks run on batches of windows."""
