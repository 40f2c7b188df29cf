"""File-folder ingestion: CSV folders whose files differ in columns and column order,
CSV files in mixed encodings, and spreadsheet workbooks.

Files are listed with the ``binaryFile`` source without its content column, which Spark
then never reads; per-file work (a header line, a workbook) runs in executors, and what it
finds meets the files' rows in joins."""

from __future__ import annotations

import csv
import io
import itertools
import os
import posixpath
import zipfile
from urllib.parse import unquote, urlparse
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

# CSV options that keep text exactly as stored: blanks, quotes, backslashes and line breaks.
# Null is written as nothing and an empty text as "". A reader tells them apart only if its
# null marker is not the empty text.
EXACT_CSV = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}
READ_EXACT_CSV = {**EXACT_CSV, "multiLine": "true", "nullValue": "\x00"}


def _open(path: str):
    """Open a file given as a Hadoop-style URI from an executor (local or any pyarrow
    file system)."""
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return open(unquote(parsed.path), "rb")
    from pyarrow import fs as pafs
    filesystem, inner = pafs.FileSystem.from_uri(path)
    return filesystem.open_input_stream(inner)


def _open_text_source(path: str):
    """Open a file as Spark's CSV reader would see it: gzip and bzip2 are decompressed."""
    raw = _open(path)
    if path.endswith(".gz"):
        import gzip
        return gzip.GzipFile(fileobj=raw)
    if path.endswith(".bz2"):
        import bz2
        return bz2.BZ2File(raw)
    return raw


def _first_lines(batches):
    for pdf in batches:
        headers = []
        for path in pdf["path"]:
            with _open_text_source(path) as fh:
                line = fh.readline()
            headers.append(next(csv.reader([line.decode("utf-8", errors="replace").rstrip("\r\n").lstrip("\ufeff")])))
        yield pd.DataFrame({"file": pdf["file"], "header": headers})


def csv_headers(spark: SparkSession, folder: str, glob: str = "*.csv*") -> DataFrame:
    """``file`` and ``header`` (column names) of every CSV file that is not empty, read by executors."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
             .load(folder).where(F.col("length") > 0).select(F.col("_metadata.file_path").alias("file"), "path"))
    return files.mapInPandas(_first_lines, "file string, header array<string>")


def read_csv_folder(spark: SparkSession, folder: str, glob: str = "*.csv*") -> DataFrame:
    """Union all CSV files of a folder aligned by header name, never by position.

    Every row meets the header of its own file in a join, so any number of files is one read and
    only the column names reach the driver. Columns a file lacks are null; empty cells read as
    null. Where a header names a column twice, the first one counts."""
    headers = csv_headers(spark, folder, glob)
    names = (headers.select(F.posexplode("header").alias("place", "name")).groupBy("name")
             .agg(F.min("place").alias("first"), F.max("place").alias("last")).orderBy("first", "name").collect())
    if not names:
        raise FileNotFoundError(f"no CSV files under {folder}")
    cells = [f"_c{i}" for i in range(max(r["last"] for r in names) + 1)]
    rows = (spark.read.options(**READ_EXACT_CSV).option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
            .schema(", ".join(f"{c} string" for c in cells)).csv(folder)
            .select(F.array(*cells).alias("cells"), F.col("_metadata.file_path").alias("file")))
    return rows.join(headers, "file").select(*[
        F.get("cells", (F.array_position("header", r["name"]) - 1).cast("int")).alias(r["name"]) for r in names])


def _bare_path(p: str) -> str:
    return posixpath.normpath(urlparse(p).path if "://" in p or p.startswith("file:") else p)


def _inside(child: str, parent: str) -> bool:
    c, p = _bare_path(child), _bare_path(parent)
    return c == p or c.startswith(p.rstrip("/") + "/")


def consolidate_csv_folder(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Combine a folder of CSV files and write the result as one headered CSV table
    outside the input folder (so a rerun reads the same inputs). Returns the table."""
    if _inside(out_path, folder):
        raise ValueError("the combined output must not be written inside the input folder")
    combined = read_csv_folder(spark, folder)
    combined.write.options(**EXACT_CSV).mode("errorifexists").csv(out_path)
    return combined


def file_encodings(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """(path, encoding): UTF-8 when every line of the file is valid UTF-8, else
    ISO-8859-1 (which accepts every byte). One distributed scan of the raw bytes."""
    lines = (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").text(folder)
             .select(F.col("_metadata.file_path").alias("path"), "value"))
    return (lines.groupBy("path").agg(F.bool_and(F.is_valid_utf8("value")).alias("utf8"))
            .select("path", F.when(F.col("utf8"), "UTF-8").otherwise("ISO-8859-1").alias("encoding")))


def read_csv_any_encoding(spark: SparkSession, folder: str, schema: str, glob: str = "*.csv") -> DataFrame:
    """Read headered CSV files decoding each as UTF-8 or ISO-8859-1 as its bytes say.

    The folder is read in both encodings, and a join keeps each file's rows in its own one, so no
    list of files passes through the driver."""
    found = file_encodings(spark, folder, glob)

    def read(encoding: str) -> DataFrame:
        rows = (spark.read.options(**READ_EXACT_CSV).option("encoding", encoding).option("pathGlobFilter", glob)
                .option("recursiveFileLookup", "true").schema(schema).csv(folder))
        names = rows.columns
        return (rows.select(F.struct(*names).alias("row"), F.col("_metadata.file_path").alias("path"))
                .join(found.where(F.col("encoding") == encoding), "path", "left_semi").select("row.*"))

    return read("UTF-8").unionByName(read("ISO-8859-1"))


# ---------------------------------------------------------------- workbooks

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _column_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _cell_text(cell, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
    v = cell.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    return v.text


def _elements(file, inside: str, name: str):
    """Every ``name`` directly in the file's element ``inside``, one at a time and dropped after use."""
    inside, name, parent = f"{{{_NS['m']}}}{inside}", f"{{{_NS['m']}}}{name}", None
    for event, element in ElementTree.iterparse(file, events=("start", "end")):
        if event == "start" and element.tag == inside:
            parent = element
        elif event == "end" and element.tag == name:
            yield element
            parent.clear()


def workbook_rows(content: bytes):
    """Header, then each data row, of the first sheet of an .xlsx workbook (cell values only)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
        first = wb.find("m:sheets/m:sheet", _NS)
        rel_id = first.get(f"{{{_NS['r']}}}id")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS) if r.get("Id") == rel_id)
        sheet_path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as strings:
                shared = ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in _elements(strings, "sst", "si")]
        width = None
        with z.open(sheet_path) as sheet:
            for row in _elements(sheet, "sheetData", "row"):
                values: dict[int, str | None] = {}
                for pos, cell in enumerate(row.findall("m:c", _NS)):
                    ref = cell.get("r")
                    values[_column_index(ref) if ref else pos] = _cell_text(cell, shared)
                cells = [values.get(i) for i in range(max(values) + 1 if values else 0)]
                if width is None:
                    width = len(cells)
                    yield [h if h is not None else f"column_{i}" for i, h in enumerate(cells)]
                else:
                    yield cells + [None] * (width - len(cells))


#: Rows of a workbook that leave a task's Python process at once.
_SHEET_ROWS = 5000


def _parse_workbooks(batches):
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows, done = workbook_rows(bytes(content)), 0
            header = next(rows, [])
            while cells := [dict(zip(header, values)) for values in itertools.islice(rows, _SHEET_ROWS)]:
                yield pd.DataFrame({"source": path, "row_no": range(done + 1, done + len(cells) + 1), "cells": cells})
                done += len(cells)


def read_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """First sheet of every workbook in the folder, first row as header, one table.

    Workbooks are parsed in executors, one file per row of the ``binaryFile`` source;
    columns are the union of all headers (missing cells null), plus the source file
    and row number."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
             .load(folder).select("path", "content"))
    parsed = files.mapInPandas(_parse_workbooks, "source string, row_no int, cells map<string,string>").cache()
    names = sorted(r.k for r in parsed.select(F.explode(F.map_keys("cells")).alias("k")).distinct().collect())
    return parsed.select("source", "row_no", *[F.col("cells")[n].alias(n) for n in names])


def local_path(uri: str) -> str:
    parsed = urlparse(uri)
    return unquote(parsed.path) if parsed.scheme in ("", "file") else uri


def ensure_folder(path: str) -> None:
    if urlparse(path).scheme in ("", "file"):
        os.makedirs(local_path(path), exist_ok=True)
