"""Batch jobs that read from input locations and publish to output locations."""
