"""The report pipelines, each a function from source tables to a DataFrame."""
