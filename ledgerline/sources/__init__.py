"""Sources: stored tables, landing files, CSV records and arrival notices."""
