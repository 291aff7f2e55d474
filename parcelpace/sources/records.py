"""Split CSV text into records and fields.

A quote opens a quoted field only at the start of the field and is literal elsewhere. Inside a
quoted field, commas and line breaks are literal and quotes are escaped by doubling. Blank lines
are skipped.
"""

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_RECORD = re.compile(rf'(?:[^"\r\n]++|(?<![^,\r\n])"{_QUOTED_TEXT}"?|")++\r?'.encode())
_FIELD = f',((?:"{_QUOTED_TEXT}"?)?[^,]*+)'
_QUOTED_PART = f'^"({_QUOTED_TEXT})"?'


class RecordSplitter:
    """Incremental record splitter. Keeps trailing CRs; input may begin inside a quoted field."""

    def __init__(self, inside_quotes: bool = False):
        self._unfinished = b'"' if inside_quotes else b""
        self._n_added = len(self._unfinished)

    @property
    def inside_quotes(self) -> bool:
        """Whether the input consumed so far ends inside a quoted field."""
        return bool(self._unfinished)

    def cut(self, chunk: bytes) -> list[bytes]:
        """Consume a chunk of LF-terminated lines and return the records it completes."""
        records = _RECORD.findall(self._unfinished + chunk)
        self._unfinished = (
            records.pop() if records and records[-1].endswith(b"\n") else b""
        )
        if records:
            records[0], self._n_added = records[0][self._n_added :], 0
        return records

    def rest(self) -> bytes:
        """Return the buffered bytes of the incomplete record."""
        return self._unfinished[self._n_added :]


def ends_inside_quotes(chunk: bytes, begins_inside: bool) -> bool:
    """Return whether a chunk of complete lines ends inside a quoted field."""
    splitter = RecordSplitter(begins_inside)
    splitter.cut(chunk)
    return splitter.inside_quotes


def iter_records(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield records without line endings from a full CSV text given as chunks of complete lines."""
    splitter, added_newline = RecordSplitter(), b""
    for chunk in chunks:
        added_newline = b"" if chunk.endswith(b"\n") else b"\n"
        yield from (
            record.removesuffix(b"\r") for record in splitter.cut(chunk + added_newline)
        )
    if splitter.inside_quotes:
        yield splitter.rest().removesuffix(added_newline)


def fields_of(record: Column) -> Column:
    """Parse a record into unquoted fields. Records without quotes are simply split on commas."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(field, _QUOTED_PART, 1), F.lit('""'), F.lit('"')
        )
        value = F.concat(unescaped, F.regexp_replace(field, _QUOTED_PART, ""))
        return F.when(field.startswith('"'), value).otherwise(field)

    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)
    when_quoted = F.when(record.contains('"'), F.transform(fields, unquote))
    return when_quoted.otherwise(F.split(record, ","))
