"""Models for imputing missing values, and tools for evaluating them."""
