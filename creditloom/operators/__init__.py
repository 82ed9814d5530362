"""DataFrame operators: features, labels, preprocessing, metrics and profiling."""
