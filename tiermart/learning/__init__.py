"""Model training and scoring on the clean tables."""
