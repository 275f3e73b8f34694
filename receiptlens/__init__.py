"""receiptlens: e-mail receipt engagement analytics on Spark.

The library loads raw receipt and open feeds (headered CSV files, loose or
zipped), normalises their timestamps, amounts and addresses, splits every feed
into a current table (newest version per id) and a history table of superseded
versions, checks the declared column constraints, and answers engagement
questions over the loaded tables.  Every step is a function from DataFrames to
DataFrames, so Catalyst plans and optimises the whole job.
"""

__version__ = "0.1.0"
