"""cinerank: catalog analytics and content-based recommendation on Spark.

Cleans and normalizes nested movie-catalog payloads, builds TF-IDF features,
ranks titles by weighted rating, finds similar titles, answers free-text
searches, recommends for all active users in one job, applies batches and
streams of user-list changes, checks data quality and keeps result history.
"""

__version__ = "0.1.0"
