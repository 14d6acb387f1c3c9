"""End-to-end jobs, each with one entry point that takes its input and output locations."""
