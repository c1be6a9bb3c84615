"""Batch jobs that compose operators and write to the warehouse. All can be rerun if interrupted."""
