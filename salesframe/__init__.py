"""salesframe: sales-workbook analytics on Spark DataFrames.

Raw spreadsheet workbooks (sheets, heading rows, text cells) are resolved,
typed and audited into one normalised sales table, from which the dashboard
measures, rankings, trends, distributions and reports are computed as lazy
DataFrames.  Every job is expressed with the DataFrame API so Catalyst can
prune, push down and plan it; Python runs only as small Arrow-batched helpers.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
