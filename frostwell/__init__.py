"""frostwell: Spark jobs that measure how weather affects gas-well production.

The package cleans station and vendor weather, joins it to daily production,
derives rolling and lagged features, fits per-well decline curves, tests whether
winterized wells changed their output on freezing days, rolls results up by
facility, and runs correlation and regression studies.  Every job is a
DataFrame plan: work is split by well, site, day or month and runs on the
executors; only small summaries (a 17x17 moment matrix, a handful of
coefficients) ever reach the Spark driver.

Layout:
    sources     table readers, declared schemas, file and JDBC scans, sinks
    functions   column expressions (text cleaning, dates, Student t)
    operators   table-level building blocks (filters, joins, windows, stats)
    plans       end-to-end analyses composed from the operators
    streaming   incremental merge of production loads
"""

__version__ = "0.1.0"
