"""Ready-made jobs over a data folder, each a function of (spark, root) returning a DataFrame."""
