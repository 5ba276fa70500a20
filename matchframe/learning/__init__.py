"""Models that learn from review decisions, labels and comments to improve on string similarity matching."""
