"""Image classifiers and models trained on human review outcomes."""
