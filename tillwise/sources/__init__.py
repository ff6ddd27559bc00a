"""I/O for reading input tables, publishing results and materializing intermediates on shared storage."""
