"""Algorithms shared across job families."""
