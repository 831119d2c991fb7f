"""Column expressions: cleaning, exact ratios, measures and margin rules."""
