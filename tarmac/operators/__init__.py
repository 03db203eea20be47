"""DataFrame-in, DataFrame-out operators: cleaning, reports, statistics, graphs."""
