"""Data quality checks for the blocks and places in each release."""
