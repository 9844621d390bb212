"""Model-based reports trained on the logs: predictions, recommendations, segments and scores."""
