"""Batch jobs: each runs one or more plans, stores the result and is safe to retry."""
