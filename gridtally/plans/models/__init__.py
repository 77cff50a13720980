"""Machine learning models for import risk, technology imputation and the 5G rollout."""
