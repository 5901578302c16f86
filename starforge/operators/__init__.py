"""Generic DataFrame operators: conforming, one-row-per-key, ordered runs, checks."""
