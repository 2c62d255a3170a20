"""Test helpers: synthetic datasets, a pure-Python reference model and result comparison."""
