"""bazaarflow: Spark-native data jobs for a small online shop.

Raw order exports, behaviour events, web access logs, user API pages,
product fetch logs and a subscriber table go in; validated, cleaned and
summarised DataFrames come out.  Every job is a plain function from
DataFrames (or a table folder) to DataFrames, built from Spark SQL
expressions so Catalyst can prune, push down and plan the work.
"""

__version__ = "0.1.0"
