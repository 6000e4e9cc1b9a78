"""Volume forecaster (MLlib gradient-boosted trees) and isolation-forest anomaly detector."""
