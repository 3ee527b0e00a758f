"""Column-level helpers: time buckets, rate rules and display formats."""
