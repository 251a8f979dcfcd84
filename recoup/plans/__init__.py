"""The pipeline from applications to reports: run folder layout, stages and resume logic."""
