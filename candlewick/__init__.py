"""candlewick: market time-series analytics as Spark DataFrame and Structured Streaming jobs.

Layout:

* ``sources``    -- declared schemas, table readers, the quote-feed source and table writers.
* ``functions``  -- column expressions (finiteness, percent distances, trading-day arithmetic,
                    JSON decoding helpers).
* ``operators``  -- DataFrame -> DataFrame building blocks (cleaning, indicators, models).
* ``plans``      -- named jobs that read tables from a folder and compose operators.
* ``streaming``  -- Structured Streaming jobs over the quote feed.
"""

__version__ = "0.1.0"
