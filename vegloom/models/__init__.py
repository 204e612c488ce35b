"""Models trained on survey data: ordination, vegetation classification and prediction."""
