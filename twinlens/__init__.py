"""twinlens: document classification and text/vector pair scoring on Spark.

The package is organised by what a piece of code consumes and produces:

* ``functions``  Column -> Column expressions (tokenising, key hashing,
  vector parsing, number formatting).  All of them are native Spark SQL
  expressions, so they stay inside whole-stage code generation.
* ``sources``    readers and writers (positional CSV, text lines, model
  folders, prediction files).
* ``operators``  DataFrame -> DataFrame steps (cleaning, splitting, label
  indexing, TF-IDF and naive Bayes as grouped aggregations, word vectors,
  tree training and inspection).
* ``plans``      the end-to-end jobs, each a function of a SparkSession and
  a data folder that returns a DataFrame.
* ``streaming``  the same scoring jobs fed by Structured Streaming.
"""

__version__ = "0.1.0"
