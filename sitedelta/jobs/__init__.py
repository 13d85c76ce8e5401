"""Batch jobs that validate their inputs, write their results and are safe to rerun."""
