"""Address-level queries for payments, holdings and activity patterns."""
