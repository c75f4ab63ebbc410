"""Storage for intermediate results and atomically committed tables on any Hadoop file system."""
