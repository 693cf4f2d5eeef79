"""Table builders: compositions of sources, operators and functions."""
