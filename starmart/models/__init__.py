"""Models trained on sales history: segmentation, propensity, forecasting, baskets and offers."""
