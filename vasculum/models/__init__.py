"""Models that train on specimens with known values and impute the missing ones."""
