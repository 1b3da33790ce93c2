"""Supporting analyses: data quality, alternative baselines, evidence, reports and approximations."""
