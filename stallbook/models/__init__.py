"""Models trained on sales data: entity resolution, segmentation, forecasting and recommendation."""
