"""Machine learning models trained on the fleet's readings."""
