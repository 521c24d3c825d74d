"""Models trained on stored clicks: scoring, recommendations, segmentation and forecasting."""
