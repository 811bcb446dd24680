"""reeltag: ratings analytics, recommendation and Chinese news tagging on Spark.

The package is organised by layer:

* ``reeltag.functions`` - column expressions (years, hours, titles, vectors);
* ``reeltag.sources``   - readers and writers for tables, delimited files, the
  news dump, corpus and prediction lines, and the article/video tables;
* ``reeltag.operators`` - DataFrame-to-DataFrame building blocks (profiling,
  rating hygiene, features, segmentation, classification, recommendation,
  sketches);
* ``reeltag.plans``     - the jobs a user runs, each a function of
  ``(spark, data_dir)`` returning a DataFrame;
* ``reeltag.streaming`` - the incremental versions of those jobs.
"""

__version__ = "0.1.0"
