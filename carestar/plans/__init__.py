"""Analytics, reporting, maintenance and data-quality jobs."""
