"""DataFrame-to-DataFrame operators: interactions, ratings, similarity, recommendations,
clusters, sales, exploration and market baskets."""
