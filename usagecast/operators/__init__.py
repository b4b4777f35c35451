"""DataFrame-to-DataFrame operators: profiling aggregates, rankings, the
regular grid, positional sequences, windows, scalers, pooling and scores."""
