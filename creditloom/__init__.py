"""Spark jobs for credit scoring based on payment behaviour."""

__version__ = "0.1.0"
