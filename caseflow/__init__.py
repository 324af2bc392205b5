"""caseflow: service-request analytics on Apache Spark.

The library sequences each request's activities and reports resolution
times, assembles free text and form answers into a labelled corpus, makes
reproducible training splits, trains and evaluates a text classifier with
MLlib, and back-fills a newly introduced category across historical
records.  Every job is a plain function from DataFrames (or a table folder)
to a DataFrame, so Catalyst plans the whole chain.

Subpackages:

* ``sources``   - typed table readers, delimited files, snapshots, block stores
* ``functions`` - column expressions (durations, text, scores)
* ``operators`` - reusable DataFrame operators (versions, positions, labels)
* ``model``     - MLlib text classifier with its code dictionary
* ``plans``     - the end-to-end jobs, one function per report or dataset
* ``streaming`` - Structured Streaming variants of the stateful jobs
"""

__version__ = "0.1.0"
