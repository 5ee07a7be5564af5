"""Models that predict missing values. Each holds out a fixed seventh of its labeled rows as a test set."""
