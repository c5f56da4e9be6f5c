"""De-duplication, reshaping, quality checks and load strategies over DataFrames."""
