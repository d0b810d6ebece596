"""DataFrame operators: cleaning, profiling, grouped statistics, sampling, features."""
