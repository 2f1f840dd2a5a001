"""Jobs: each takes (spark, folder of input tables) and returns a DataFrame."""
