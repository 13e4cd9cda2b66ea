"""cinelake: a Spark-native media catalog engine.

Landed API pages and a JSON topic feed keyed raw tables; the raw tables are
normalized into one catalog; the catalog feeds dashboard analytics and a genre
classifier.  Everything is expressed with DataFrames, Spark SQL, Structured
Streaming and MLlib so that the same code runs on a laptop and on a cluster.
"""

__all__ = ["session"]
