"""Turn wide spreadsheet exports of national exam results into clean relational tables, checks,
load scripts and reports, as composable Spark DataFrame operators."""

__version__ = "0.1.0"
