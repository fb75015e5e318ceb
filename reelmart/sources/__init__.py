"""I/O for raw extracts, SQL dumps, databases, stored tables and scratch space."""
