"""Telling a table that can't be read from a failure around it."""

from __future__ import annotations

import re

# Conditions that Spark reports for missing or damaged tables and for rows that can't be evaluated.
_TABLE_CONDITIONS = {
    "CANNOT_READ_FILE_FOOTER", "FAILED_READ_FILE", "PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "USER_RAISED_EXCEPTION",
}
# Java exceptions of lost connections, timeouts and machines without memory or disk, by a part of their name.
_OUTAGES = re.compile(r"^java\.net\.|Connection|Timeout|Interrupted|Recoverable|SQLTransient|NonTransientConnection|OutOfMemory|NoSpace|UnknownHost|Standby|Retriable")


def _causes(error: BaseException):
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        yield cause
        cause = cause.getCause()


def table_at_fault(error: BaseException) -> bool:
    """True if ``error`` says that a table is missing, damaged or not readable as it is.

    Lost connections and executors, timeouts and lack of memory are no fault of the table: the same
    count may work next time. So are errors of unknown kind.
    """
    found = False
    for cause in _causes(error):
        name = cause.getClass().getName()
        if _OUTAGES.search(name):
            return False
        condition = re.search(r"\[([A-Z_]+)[.\]]", str(cause.getMessage()))
        state = str(cause.getSQLState()) if "SQL" in name and name.startswith(("java.sql.", "com.")) else ""
        # SQL states of syntax, access, missing objects and columns that can't be compared.
        found = found or bool(condition and condition[1] in _TABLE_CONDITIONS) or state.startswith(("42", "S0", "X0X"))
    return found
