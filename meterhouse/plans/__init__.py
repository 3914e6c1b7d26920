"""Batch jobs. Each runs against a warehouse and is safe to rerun after an interruption at any point."""
