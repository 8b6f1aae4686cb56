"""Python kernels for steps with no native Spark expression. Spark partitions and shuffles their input."""
