"""Models trained on the chart data and the store tables."""
