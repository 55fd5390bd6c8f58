"""File format options and path conventions shared by readers and writers."""

from __future__ import annotations

import uuid
from datetime import date

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

# Standard CSV. By default Spark escapes quotes with a backslash and trims values on write.
CSV_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **_TIMESTAMP_OPTIONS,
}

JSON_DIALECT = _TIMESTAMP_OPTIONS

# Prevents Spark's parsers from treating a data column named _corrupt_record as the corrupt record column.
CORRUPT_RECORD_OPTIONS = {"columnNameOfCorruptRecord": uuid.uuid4().hex}

# Date partition column for the subfolders of a zone.
DAY = "day"


def date_partition_path(root: str, day: date) -> str:
    return f"{root}/{DAY}={day.isoformat()}"
