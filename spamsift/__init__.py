"""Spark-native ham/spam text classification and clustering.

The package turns JSON envelope streams and landed message tables into
word-vector features, trains and applies naive Bayes, logistic, gradient
descent, neural and k-means models, and reports accuracy and data-health
tables, all as Spark DataFrame jobs that scale out with the data.
"""

__version__ = "0.1.0"
