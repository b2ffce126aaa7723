"""Training, scoring, explainability and analysis for the arrest models."""
