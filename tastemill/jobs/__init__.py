"""End-to-end jobs that take paths and settings, write outputs and return results."""
