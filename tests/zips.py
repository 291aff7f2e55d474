"""Helpers for writing and reading zipped exports in plain Python."""

import csv
import io
import zipfile
from pathlib import Path

from parcelpace.schemas import DOUBLE, EXPORTS, INT, TEXT, TIME
from parcelpace.sources import archives
from tests import plain, sources

CONVERTERS = {
    TEXT: lambda text: text,
    INT: plain.to_int,
    DOUBLE: plain.to_number,
    TIME: plain.to_time,
}


def build_zip(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def to_zip_members(
    tables: dict[str, list[tuple]], reverse: bool = False
) -> dict[str, str]:
    members = {}
    for export in EXPORTS:
        buffer = io.StringIO()
        rows = [export.schema.names, *tables.get(export.table, [])]
        csv.writer(buffer).writerows(row[:: -1 if reverse else 1] for row in rows)
        members[export.file_name] = buffer.getvalue()
    return members


def read_archives(source: str) -> dict[str, dict[str, list[list[str]]] | None]:
    """Return CSV records (header first) by archive and file name. Corrupt archives map to None."""
    if Path(source, "source_archives.parquet").exists():
        contents = dict(sources.read_rows(source, "source_archives"))
    else:
        contents = {path.name: path.read_bytes() for path in Path(source).glob("*.zip")}
    csv.field_size_limit(2**31 - 1)
    result = {}
    for name, content in contents.items():
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            members = {
                n: archive.read(n).decode("utf-8-sig") for n in archive.namelist()
            }
        except zipfile.BadZipFile:
            result[name] = None
        else:
            result[name] = {
                file_name: list(filter(None, csv.reader(io.StringIO(text, newline=""))))
                for file_name, text in members.items()
                if file_name in archives.FILE_NAMES
            }
    return result


def cast_records(records: list[list[str]], schema) -> list[tuple]:
    row_dicts = (dict(zip(records[0], record)) for record in records[1:])
    return [
        tuple(CONVERTERS[f.dataType](row.get(f.name) or None) for f in schema)
        for row in row_dicts
    ]
