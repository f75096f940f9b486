"""NumPy kernels that the corpus operators run on executors, over batches of bounded size."""
