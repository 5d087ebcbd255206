"""Machine learning models trained on member and payment data."""
