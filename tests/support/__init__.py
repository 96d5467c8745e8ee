"""Test helpers: small input tables, pure-Python reference implementations of the jobs, and comparison utilities."""
