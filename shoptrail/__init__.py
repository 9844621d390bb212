"""Batch and streaming analytics over an online shop's visit log, ad-click feed and log files."""

__version__ = "0.1.0"
