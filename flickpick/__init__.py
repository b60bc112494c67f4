"""flickpick: movie recommendation and offline evaluation as Spark DataFrame jobs.

Every operator takes and returns DataFrames and answers all users or requests in
one distributed job: content similarity over genre TF-IDF, PureSVD collaborative
filtering, a CF-first hybrid with a content fallback for new users, popularity
and random baselines, reproducible splits, and Precision@k / Recall@k.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
