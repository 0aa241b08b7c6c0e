"""Batch jobs that take storage paths, write tables and are safe to rerun."""
