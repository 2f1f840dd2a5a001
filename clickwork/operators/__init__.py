"""DataFrame-to-DataFrame operators: splits, encoders, aggregates, metrics."""
