"""cinegrain: batch and streaming Spark jobs that turn raw movie-catalogue feeds
(metadata, credits, keywords, id links and user ratings) into clean silver
tables, a joined gold table and analytics over them.

Layout:

* ``sources``   - readers for the raw feeds and writers for the layers.
* ``functions`` - column-level building blocks (CSV splitting, Python-literal
  decoding, text repair, dates, amounts, flags, rating validity).
* ``operators`` - table-level transforms that know nothing about movies
  (latest row per key, merges, nesting, reports, joins, graphs, similarity).
* ``plans``     - the catalogue jobs composed from the two layers above.
* ``streaming`` - Structured Streaming versions of the rating jobs.
"""

__version__ = "0.1.0"
