"""Graph analysis of payments, transfers and contract creations."""
