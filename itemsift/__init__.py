"""itemsift: an item-based collaborative-filtering recommender built on Spark DataFrames.

It turns logs of shopping actions into each user's best-scoring items: clean and
deduplicate the log, weight actions into user-item preferences ``P``, count how many
users each pair of items shares (``C``), score candidates with the sparse product
``R = P . C`` and keep each user's top items. Every step is a DataFrame function
built from Spark's own operators.
"""

__version__ = "0.1.0"
