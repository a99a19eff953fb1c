"""Raw data sources: Parquet extracts, landed CSV and JSON files, and the exchange rate lake."""
