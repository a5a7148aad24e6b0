"""Ingest, archive, clean and analyse pins (posted pictures and videos) on Spark.

Importing the package has no side effects. Jobs take their session, stores and credentials from
the caller; ``python -m corkboard --help`` lists the ones that run from the command line.
"""

__version__ = "0.1.0"
