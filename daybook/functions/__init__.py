"""Spark SQL expression builders. All expressions run in the JVM, with no Python UDFs."""
