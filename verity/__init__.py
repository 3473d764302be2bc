"""verity: news-article real/fake classification on Spark.

Loads and labels article corpora, cleans and tokenizes text, builds TF-IDF and
category features, trains and compares naive Bayes and random forest models,
and scores tables or streams of requests with the saved pipelines, all through
the DataFrame, MLlib and Structured Streaming APIs.
"""

__version__ = "0.1.0"
