"""Challenger models trained on the lender's own data, as alternatives to its manually defined rules."""
