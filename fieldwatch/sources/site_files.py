"""Form CSV files of many sites, held as one row (path, content) per file, as one table of records.

Every file has its own columns, so a record keeps them as a list of names and values.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwatch.functions.text import file_stem

MISSING = frozenset(["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "#N/A", "<NA>"])
# An optional quoted part, what follows it, and the end of the value.  A backslash is an ordinary character.
VALUE = re.compile(r'(?:"([^"]*(?:""[^"]*)*)")?([^,\n]*)(,|\n|\Z)')
ROWS = 5_000

FIELDS = "array<struct<name:string,value:string>>"
RECORDS = f"path string, kind string, record bigint, fields {FIELDS}"
_TYPES = [pa.string(), pa.string(), pa.int64(), pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))]


def csv_records(text: str) -> Iterator[list[str]]:
    """The values of each record; lines end in LF or CRLF, and empty ones are no records."""
    values: list[str] = []
    for quoted, rest, end in (m.groups() for m in VALUE.finditer(text.removeprefix("﻿"))):
        if end != ",":
            rest = rest.removesuffix("\r")
        values.append(rest if quoted is None else quoted.replace('""', '"') + rest)
        if end != ",":
            if len(values) > 1 or values[0] or quoted is not None:
                yield values
            values = []


def file_records(path: str, text: str) -> Iterator[tuple[str, str, int, list[dict]]]:
    """(path, kind, number, fields) of the header and of each record.

    Values missing at a record's end are null.  A record with more values than the header is of the kind
    ``surplus``: it has no fields, as nobody knows which value belongs to which column.
    """
    records = csv_records(text)
    names = next(records, [])
    if names:
        yield path, "header", 0, [{"name": n, "value": None} for n in names]
    for number, values in enumerate(records, 1):
        if len(values) > len(names):
            yield path, "surplus", number, []
        else:
            known = [None if v in MISSING else v for v in values] + [None] * (len(names) - len(values))
            yield path, "record", number, [{"name": n, "value": v} for n, v in zip(names, known)]


def read_site_files(files: DataFrame) -> DataFrame:
    """Path, fid, kind (header, record or surplus), record and fields of all form CSV files in ``files``."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)],
                                              ["path", "kind", "record", "fields"])

        rows: list[tuple] = []
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for row in file_records(path.as_py(), content.as_py() or ""):
                    rows.append(row)
                    if len(rows) == ROWS:
                        yield batch_of(rows)
                        rows = []
        if rows:
            yield batch_of(rows)

    forms = files.where(F.col("path").contains("clean-form/") & F.col("path").contains(".csv"))
    return (forms.select("path", "content").mapInArrow(parse, RECORDS)
            .select("path", file_stem("path").alias("fid"), "kind", "record", "fields"))
