"""Sales, product, basket, customer, logistics and review analytics, built on the clean and model tables."""
