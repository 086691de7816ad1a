"""Queries over the run history of the scheduled jobs that refresh the tables."""
