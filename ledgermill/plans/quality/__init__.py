"""Data quality checks for source tables before loading and output tables after loading."""
