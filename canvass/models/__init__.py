"""Response models: leakage-free preprocessing, training, tuning, saved bundles and scoring."""
