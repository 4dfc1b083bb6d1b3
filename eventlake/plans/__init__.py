"""End-to-end jobs and report queries built from the operators."""
