"""Read XLSX workbooks as rows. Files are distributed across tasks and decoded independently."""

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sitedelta.sources.cell_types import CellTypes

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BATCH = 4096
_ROW_SCHEMA = pa.schema(
    [
        ("workbook_id", pa.int64()),
        ("file_path", pa.string()),
        ("sheet_no", pa.int32()),
        ("sheet", pa.string()),
        ("row_no", pa.int32()),
        ("headers", pa.map_(pa.int32(), pa.string())),
        ("columns", pa.map_(pa.int32(), pa.string())),
        ("cells", pa.map_(pa.int32(), pa.string())),
        (
            "typed",
            pa.map_(pa.int32(), pa.struct({"kind": pa.string(), "value": pa.string()})),
        ),
        ("error", pa.string()),
    ]
)


def list_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively load all .xlsx files in a folder as ``workbook_id, file_path, content``.

    The id is the modification time followed by a hash of the path, so newer files have
    higher ids.
    """
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )
    workbook_id = F.unix_seconds("modificationTime") * 10**9 + F.pmod(
        F.xxhash64("path"), 10**9
    )
    return files_df.select(
        workbook_id.alias("workbook_id"), F.col("path").alias("file_path"), "content"
    )


def read_workbooks(workbooks: DataFrame) -> DataFrame:
    """Decode every sheet of every workbook into one record per non-empty row below the header.

    ``headers`` (row 1) and ``cells`` map column numbers to non-empty strings, and ``columns``
    assigns a unique name to every populated column. ``typed`` holds the ``kind`` and ``value`` of
    non-text cells. A sheet with no data rows yields one record with a null ``row_no``, and an
    unreadable file yields one record with the reason in ``error``.
    """
    contents = workbooks.select("workbook_id", "file_path", "content")
    return contents.mapInArrow(_decode_batches, from_arrow_schema(_ROW_SCHEMA))


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for file in batch.to_pylist()
        for row in _decode_workbook(**file)
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _ROW_SCHEMA)


def _decode_workbook(workbook_id: int, file_path: str, content: bytes) -> list[dict]:
    file_metadata = {"workbook_id": workbook_id, "file_path": file_path}
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return [file_metadata | row for row in _iter_workbook_rows(archive)]
    except Exception as error:
        # A corrupt file can raise from the ZIP reader, decompressor, XML parser or any index lookup.
        return [file_metadata | {"error": f"{type(error).__name__}: {error}"}]


def _iter_workbook_rows(archive: zipfile.ZipFile) -> Iterator[dict]:
    parts = {"sharedStrings": "xl/sharedStrings.xml", "styles": "xl/styles.xml"}
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        target = posixpath.normpath(posixpath.join("/xl", rel.get("Target")))[1:]
        parts[rel.get("Id")] = parts[posixpath.basename(rel.get("Type", ""))] = target
    shared_strings = []
    if parts["sharedStrings"] in archive.namelist():
        shared_strings = [
            _extract_text(item)
            for item in _iter_xml_elements(archive, parts["sharedStrings"], "si")
        ]
    styles = (
        archive.read(parts["styles"]) if parts["styles"] in archive.namelist() else b""
    )
    cell_types = CellTypes.parse(archive.read("xl/workbook.xml"), styles)

    for sheet_no, sheet in enumerate(
        _iter_xml_elements(archive, "xl/workbook.xml", "sheet"), start=1
    ):
        (rel_id,) = [value for name, value in sheet.items() if name.endswith("}id")]
        rows, typed_rows = _read_sheet_cells(
            archive, parts[rel_id], shared_strings, cell_types
        )
        sheet_metadata = {
            "sheet_no": sheet_no,
            "sheet": sheet.get("name"),
            "columns": _column_names(rows),
        }
        sheet_metadata["headers"] = rows.pop(1, {})
        for row_no, cells in rows.items() or [(None, None)]:
            yield sheet_metadata | {
                "row_no": row_no,
                "cells": cells,
                "typed": typed_rows.get(row_no),
            }


def _column_names(rows: dict[int, dict[int, str]]) -> dict[int, str]:
    """Build unique column names, appending ``#<number>`` to missing or duplicate headers."""
    headers, numbers_by_name = rows.get(1, {}), {}
    reserved = set(headers.values())
    for number in sorted(set().union(*rows.values())):
        name = headers.get(number, "")
        while (
            not name
            or name in numbers_by_name
            or (name != headers.get(number) and name in reserved)
        ):
            name += f"#{number}"
        numbers_by_name[name] = number
    return {number: name for name, number in numbers_by_name.items()}


def _iter_xml_elements(
    archive: zipfile.ZipFile, part: str, tag_name: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.rpartition("}")[2] == tag_name:
                yield element
                element.clear()


def _read_sheet_cells(
    archive: zipfile.ZipFile,
    part: str,
    shared_strings: list[str],
    cell_types: CellTypes,
) -> tuple[dict[int, dict], dict[int, dict]]:
    """Return a sheet's string values and typed values, each keyed by row and column number.

    A row or cell without an explicit reference takes the position after the previous one.
    """
    rows, typed_rows, row_no = {}, {}, 0
    for row in _iter_xml_elements(archive, part, "row"):
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        for cell in row.iterfind("{*}c"):
            column_no = _column_number(cell.get("r", "")) or column_no + 1
            if not (0 < row_no < 2**31 and column_no < 2**31):
                raise ValueError(f"no such cell: row {row_no}, column {column_no}")
            if value := _cell_value(cell, shared_strings):
                rows.setdefault(row_no, {})[column_no] = value
                if (typed_value := cell_types.read(cell, value))[0] != "text":
                    typed_rows.setdefault(row_no, {})[column_no] = typed_value
    return rows, typed_rows


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in re.match("[A-Z]*", cell_ref)[0]:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _cell_value(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "".join(_extract_text(item) for item in cell.iterfind("{*}is"))
    if raw_value and cell_type == "s":
        return shared_strings[int(raw_value)]
    if raw_value and cell_type == "n" and not raw_value.isdigit():
        number = Decimal(raw_value)
        if (
            number == number.to_integral_value()
            and number.adjusted() <= sys.float_info.max_10_exp
        ):
            return str(int(number))
    return raw_value


def _extract_text(item: ElementTree.Element) -> str:
    """Return the plain text or concatenated rich text runs, excluding phonetic hints."""
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )
