"""The late-arrival model: encoders, logistic regression, scoring, evaluation."""
