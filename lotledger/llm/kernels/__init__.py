"""Array kernels that run on a bounded amount of data within a single Spark task."""
