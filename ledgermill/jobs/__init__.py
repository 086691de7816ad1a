"""Batch jobs that load and maintain tables. Each takes its sources and targets as arguments."""
