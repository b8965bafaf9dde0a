"""Rating, forecasting and clustering models fitted on the searches table."""
