"""Statistical models that provide fair performance baselines for centres and agents."""
