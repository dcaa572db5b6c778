"""Models for trip duration prediction, demand forecasting and station clustering."""
