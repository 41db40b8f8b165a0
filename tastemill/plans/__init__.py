"""Query plan patterns that keep per-task work bounded regardless of key skew."""
