"""Model training and evaluation on holdout periods."""
