"""caseflow: case-management and grant reporting on Spark.

Every job is a lazy DataFrame transformation over the agency's client and court
tables: build the population of a reporting period, then compute enrollment flows,
demographics, outcome measures, data-quality audits and funder reports for one
period or many side by side.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
