"""Readers for source tables, SQL templates, staged CSV shards and relational databases."""
