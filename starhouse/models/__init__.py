"""Models trained on warehouse data. Each predictive model includes an evaluation on held-out data."""
