"""DataFrame utilities that preserve exact results and parallelism under data skew."""
