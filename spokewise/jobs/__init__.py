"""End-to-end batch jobs that are safe to rerun after any interruption."""
