"""Ready-made jobs: each reads the project tables of a data folder and returns one report."""
