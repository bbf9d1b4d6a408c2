"""Household energy analytics on Spark.

The library loads a household-energy registry (postal codes, manufacturers,
households, appliances and power generators) from flat files into a
normalised set of tables, checks their keys and value domains, answers the
registry's reports as DataFrame functions, and validates new submissions in
batch or streaming jobs.

Layout:
    sources     raw readers with declared schemas, the model table store
    functions   Column-level helpers: text parsing, rounding, geography, domains
    operators   reusable DataFrame operators (key resolution, numbering,
                heavy hitters, spatial pairs, connected components)
    plans       the load, the quality checks, the reports and the intake
    streaming   Structured Streaming wrappers of the intake
    jobs        one function per query taking (spark, raw_dir)
"""

__all__ = ["jobs"]
