"""End-to-end jobs that read input tables and store results."""
