"""Jobs over the project tables: each takes (spark, tables folder) and returns a DataFrame."""
