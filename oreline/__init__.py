"""oreline: mining production analytics on Spark.

Loads and validates extraction events and lab assays, keeps daily tonnage and
grade summaries current, flags volume anomalies against a site's recent mean,
forecasts seven days of output, gates and audits changes to stored events, and
answers dashboard questions -- all as DataFrame and Structured Streaming jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
