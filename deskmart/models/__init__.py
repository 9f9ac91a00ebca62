"""Models trained on the mart: adjusted ratings, predictions, forecasts and recommendations."""
