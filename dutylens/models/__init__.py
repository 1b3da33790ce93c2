"""Machine learning components of the detector: the expected-price model and related models."""
