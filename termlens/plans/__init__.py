"""End-to-end jobs, from sources to published tables. These are the scheduler's entry points and raise on failure."""
