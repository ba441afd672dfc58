"""Table readers, output publishing and scratch space on shared storage."""
