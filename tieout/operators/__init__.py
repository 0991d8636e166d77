"""General-purpose DataFrame operators that preserve parallelism under heavy key skew."""
