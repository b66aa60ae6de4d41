"""Rating thresholds and valid ranges shared by reports, ingestion jobs and recommenders."""

MIN_RATING = 1
MAX_RATING = 5
RATING_LEVELS = tuple(range(MIN_RATING, MAX_RATING + 1))
NEUTRAL_RATING = (MIN_RATING + MAX_RATING) / 2

# Minimum rating that counts as a like.
MIN_LIKED_RATING = 4

# A movie needs more than this many ratings to appear in rankings.
POPULARITY_THRESHOLD = 10

# A movie needs more than this many ratings to be a recommendation candidate.
CANDIDATE_THRESHOLD = 100

# Minimum number of rated movies for a user to count as active.
MIN_ACTIVE_USER_MOVIES = 20

# Number of ratings per active user held out for the test set.
HELD_OUT_PER_USER = 10

# Ages outside this range are treated as data entry errors.
MIN_AGE = 1
MAX_AGE = 120
