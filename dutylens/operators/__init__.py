"""DataFrame transformations for scoring, and the exact, skew-resistant primitives they are built on."""
