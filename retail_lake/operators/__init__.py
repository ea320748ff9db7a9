"""Generic DataFrame operators with no marketplace-specific logic. Each handles heavily skewed keys."""
