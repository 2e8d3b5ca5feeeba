"""DataFrame operators: encoders, splits, lookups, histories and metrics."""
