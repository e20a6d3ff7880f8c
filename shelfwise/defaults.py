"""Default settings of the recommender experiment, shared by all jobs."""

SEED = 42

# ALS hyperparameters: number of latent factors, L2 regularization strength, and number of iterations.
RANK = 10
REG = 0.01
ITERATIONS = 10

# Minimum number of ratings a user needs to be included in the experiment.
MIN_RATINGS = 11

# Minimum rating, actual or predicted, for a book to count as liked.
MIN_LIKED_RATING = 3

# Top-k sizes for evaluation, user-facing recommendations, and a book's nearest neighbours.
EVALUATION_K = 500
RECOMMENDATION_K = 10
NEIGHBOURS = 15

# Approximate search: effort from 0 to 1 (1 is exact) for recommendations and neighbours, and candidates per user.
SEARCH_EFFORT = 0.7
NEIGHBOUR_EFFORT = 0.5
CANDIDATES = 1000

# Number of books sampled for a scatter plot, and the sampling seed.
MAP_BOOKS = 400_000
MAP_SEED = 66
