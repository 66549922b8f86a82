"""DataFrame -> DataFrame operators: cleaning, features, profiling, rules and review."""
