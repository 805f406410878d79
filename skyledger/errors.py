"""Helpers for summarizing Spark job failures and distinguishing them from bugs in the calling code."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def error_summary(error: Exception) -> str:
    """Return the first line of the error message, omitting the query plan or stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
