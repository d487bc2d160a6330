"""Threshold tuning and model training on boxes, streaks and human reviews."""
