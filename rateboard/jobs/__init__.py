"""Batch jobs that update or publish from a store. Each is safe to rerun after an interruption."""
