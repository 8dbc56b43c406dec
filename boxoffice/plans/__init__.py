"""Jobs: each reads a folder of stored tables and feeds, runs an operator and returns or writes its result."""
