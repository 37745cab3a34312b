"""DataFrame -> DataFrame operators of the load and of the reports."""
