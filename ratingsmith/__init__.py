"""ratingsmith: ratings analytics and recommendations on Spark.

The package loads a title catalog, user ratings, personal rating lists and a
log of metadata lookups; ranks titles, genres and studios; trains an
alternating-least-squares recommender; picks each user's best unseen series
and films; enriches them with cleaned metadata and exports CSV and text
reports.  Every operator is a plain function from DataFrames to a DataFrame
(or from Columns to a Column), so Catalyst plans whole jobs end to end.

Layout:

* ``sources``   -- readers and writers (Parquet tables, CSV, text reports)
* ``functions`` -- Column expressions (casting, tag splitting, metadata)
* ``operators`` -- DataFrame operators (statistics, ranking, lookups, model)
* ``plans``     -- complete jobs over a data folder, one per report
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
