"""Training, scoring and explainability for bad-loan classifiers."""
