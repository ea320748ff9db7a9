"""Predictive models trained on lake data. Each model is fitted on earlier rows and marks later ones as the test set."""
