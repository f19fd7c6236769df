"""Models that impute missing warehouse data and profile owners, each evaluated on held-out data."""
