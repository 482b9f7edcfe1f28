"""Domain-agnostic DataFrame operators that stay distributed when keys are skewed."""
