"""Queries over token deployments, amounts, ownership and audiences."""
