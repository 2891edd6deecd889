"""Ready-to-run jobs: read a table folder, apply operators with a run's parameters."""
