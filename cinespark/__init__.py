"""cinespark: movie-catalog and rating analytics as distributed Spark DataFrame jobs.

The package cleans a raw movie catalog and rating dump, ranks titles by a
vote-weighted score, finds similar titles by TF-IDF cosine, builds the catalog
reports, fits and evaluates a biased factor model for ratings, and keeps the
rating tables current from a stream of rating events.

Modules:

* ``functions`` -- column expressions (casts, Python-literal decoding, scoring, text).
* ``operators`` -- DataFrame-to-DataFrame building blocks and queries.
* ``sources``   -- table readers, CSV scans and sinks, staging and publishing.
* ``plans``     -- end-to-end jobs over a folder of input tables.
* ``streaming`` -- Structured Streaming jobs over arriving rating events and catalog files.
"""

__version__ = "0.1.0"
