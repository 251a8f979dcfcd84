"""Experiments: arm assignment, outcome valuation, result analysis and rollout decisions."""
