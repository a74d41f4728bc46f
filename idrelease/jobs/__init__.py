"""Jobs over a folder of Parquet tables, one per report or release step."""
