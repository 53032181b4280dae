"""The abandonment risk model: labels, training, evaluation, explanation and forecasts."""
