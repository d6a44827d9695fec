"""End-to-end jobs taking (spark, tables_folder) and returning a DataFrame."""
