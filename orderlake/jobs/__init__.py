"""Batch jobs that modify the lake. Each is safe to interrupt at any point and rerun."""
