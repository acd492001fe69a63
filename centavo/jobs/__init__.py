"""Job entry points that take paths, write results and can be safely rerun after a failure."""
