"""Analytics operators, with one module per group of related jobs."""
