"""Operators: DataFrame-to-DataFrame transformations.

Ratings have the columns ``user_id``, ``item_id`` and ``rating``. Unless documented otherwise, an
operator expects one finite rating per user and item and may scan its input several times, so pass
a materialized DataFrame; ``ratings.prepare_ratings`` builds one from a raw log.
"""
