"""Machine learning models trained on time series and user questions."""
