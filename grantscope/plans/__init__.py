"""Jobs over a folder of exports: each function takes (spark, root) and returns a DataFrame."""
