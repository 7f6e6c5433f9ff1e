"""Models trained on historical activity and evaluated on a later holdout period."""
