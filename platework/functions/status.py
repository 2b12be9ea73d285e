"""Format and parse status lines: ``OK: <stem>`` on success and ``ERROR en <stem>: <message>`` on failure.

Lines are classified by prefix only, so a stem or message may itself contain ``OK`` or ``ERROR``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed parts of a status line.
SUCCESS_PREFIX = "OK: "
FAILURE_PREFIX = "ERROR en "
SEPARATOR = ": "


def format_status_line(stem: Column, error: Column) -> Column:
    """Format a sample's status line. A null ``error`` indicates success."""
    failure_line = F.concat(F.lit(FAILURE_PREFIX), stem, F.lit(SEPARATOR), error)
    return F.when(error.isNull(), F.concat(F.lit(SUCCESS_PREFIX), stem)).otherwise(
        failure_line
    )


def is_success(line: Column) -> Column:
    """Return whether the line reports a success, or null if the line is null."""
    return line.startswith(SUCCESS_PREFIX)


def is_failure(line: Column) -> Column:
    """Return whether the line reports a failure, or null if the line is null."""
    return line.startswith(FAILURE_PREFIX)


def is_status_line(line: Column) -> Column:
    """Return whether the line is a status line, or null if the line is null."""
    return is_success(line) | is_failure(line)


def parse_status_stem(line: Column) -> Column:
    """Extract the sample stem from a status line. Return null for any other line."""
    failed_stem = F.substring_index(
        _substring_after_prefix(line, FAILURE_PREFIX), SEPARATOR, 1
    )
    return F.when(is_success(line), _substring_after_prefix(line, SUCCESS_PREFIX)).when(
        is_failure(line), failed_stem
    )


def parse_failure_message(line: Column) -> Column:
    """Extract the error message. Return null if the line is not a failure or has no separator."""
    separator_pos = F.instr(line, SEPARATOR)
    return F.when(
        is_failure(line) & (separator_pos > 0),
        F.substr(line, separator_pos + len(SEPARATOR)),
    )


def _substring_after_prefix(line: Column, prefix: str) -> Column:
    return F.substr(line, F.lit(len(prefix) + 1))
