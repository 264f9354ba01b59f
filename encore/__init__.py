"""encore: implicit-feedback recommendation analytics on Spark DataFrames.

The package loads listening data (play counts, an artist catalog and a table of
misspelt artist ids), repairs ids, profiles users and artists, makes
reproducible train/validation/test splits, fits and tunes implicit ALS factor
models, evaluates them by per-user top-X overlap and produces named
recommendations. Every step is a Spark job over DataFrames.

Layout:
    sources/     readers with explicit schemas, text-line parsers, loaders
    functions/   column expressions (ids, hashing, names, stand-in factors)
    operators/   table-level operators (aliases, stats, splits, retrieval, ...)
    plans/       whole jobs over a data folder, one function per job
    streaming/   Structured Streaming jobs over the submission log
"""

__version__ = "0.1.0"
