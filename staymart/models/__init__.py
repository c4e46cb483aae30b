"""Statistical models of prices, demand and ratings, each fitted on its full dataset."""
