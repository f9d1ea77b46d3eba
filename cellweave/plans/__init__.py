"""End-to-end jobs that chain several analyses."""
