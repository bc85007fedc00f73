"""DataFrame-to-DataFrame operators: rollups, reports, preparation, models."""
