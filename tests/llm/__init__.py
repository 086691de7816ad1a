"""Tests for the corpus operators. All texts, labels, pages and numbers are synthetic."""
