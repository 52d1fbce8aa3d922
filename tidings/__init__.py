"""tidings: social-post sentiment, classifier evaluation, spam similarity and
hierarchical clustering as Spark DataFrame and Structured Streaming jobs.

Sub-packages:

* ``sources``   - table, file, CSV and stream readers.
* ``functions`` - column expressions for text cleaning, tokenising and stemming.
* ``operators`` - DataFrame -> DataFrame building blocks (parsing, classifiers,
  metrics, TF-IDF similarity, clustering).
* ``plans``     - named batch jobs over a folder of Parquet tables.
* ``streaming`` - the live jobs: label streams, rankings, archives.
"""

__all__ = ["config"]
