"""Ready-made jobs: each reads the tables of one data folder and runs an analysis."""
