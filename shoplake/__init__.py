"""shoplake: a PySpark warehouse for an online shop's landing exports.

The package turns raw landing tables (customers, payments, reviews, competitor
prices, support tickets, mail sends, stock movements and campaigns) into a star
schema, and answers sales, product, marketing, data-quality and profiling
questions from it. Every job is a lazy DataFrame plan; only sinks and checks
trigger Spark actions.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
