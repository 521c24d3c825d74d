"""Click data sources: Parquet tables, JSON Lines history files and the click topic."""
