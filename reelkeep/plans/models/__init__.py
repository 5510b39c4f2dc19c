"""Models that impute missing values. Each is saved, reloaded and evaluated on held-out titles."""
