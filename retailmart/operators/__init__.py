"""Domain-agnostic DataFrame algorithms that stay parallel under key skew."""
