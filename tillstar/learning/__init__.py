"""Models fitted to the invoice lines: forecasts, elasticities, segments and scores."""
