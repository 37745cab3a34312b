"""Plans: the load as a set of lazily computed DataFrames, its writer and jobs."""
