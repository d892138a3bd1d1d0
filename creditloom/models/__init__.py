"""Training, selection, persistence, scoring and explanation of credit default classifiers."""
