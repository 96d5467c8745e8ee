"""Predictive models trained on the blocks and the request log."""
