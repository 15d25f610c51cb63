"""Read raw cell values from an XLSX sheet. This runs on executors; casting and validation are left to Spark."""

import io
import posixpath
import re
import zipfile
import zlib
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import batched
from xml.etree import ElementTree

import pyarrow as pa

UNREADABLE, NO_SHEET = "unreadable", "no_sheet"

# A sheet row, or a file-level status record when row_no is null.
ROW_TYPE = pa.struct(
    {
        "row_no": pa.int32(),
        "texts": pa.list_(pa.string()),
        "numeric": pa.list_(pa.bool_()),
        "problem": pa.string(),
        "missing_headers": pa.list_(pa.string()),
    }
)
ROWS_PER_BATCH = 10_000

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_ESCAPED_CHARACTER_PATTERN = re.compile("_x(00[01][0-9A-F]|005F)_")
_EMPTY_CELL = (None, False)
_MAX_ROW_NO = 2**31 - 1

Cell = tuple[str | None, bool]


def read_sheets(
    batches: Iterator[pa.RecordBatch], content: str, sheet: str, headers: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Explode the ``content`` column into a ``sheet`` column, repeating the other columns for each parsed row."""
    for batch in batches:
        metadata = batch.drop_columns([content])
        file_indices = []
        buffer = []
        for index, file in enumerate(batch[content]):
            for rows in read_sheet(file.as_py(), sheet, headers):
                file_indices += [index] * len(rows)
                buffer.append(rows)
                if len(file_indices) >= ROWS_PER_BATCH or index == len(batch) - 1:
                    yield pa.record_batch(
                        [
                            *metadata.take(file_indices).columns,
                            pa.concat_arrays(buffer),
                        ],
                        [*metadata.column_names, "sheet"],
                    )
                    file_indices, buffer = [], []


def read_sheet(
    content: bytes | None, sheet: str, headers: Sequence[str]
) -> Iterator[pa.StructArray]:
    """Yield batches of the rows that have a value under any of ``headers``, followed by a file-level status record.

    A corrupt file yields only the status record. At most one batch is buffered, and corruption may only be detected at
    the end of the file, so a sheet that spans multiple batches is read twice.
    """

    def iter_batches() -> Iterator[pa.StructArray]:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as package:
            for rows in batched(
                _iter_declared_cells(package, sheet, headers), ROWS_PER_BATCH
            ):
                yield pa.array(rows, ROW_TYPE)

    try:
        ((last_index, last_batch),) = deque(enumerate(iter_batches()), maxlen=1)
    except _CORRUPT_FILE_ERRORS:
        last_index, last_batch = 0, pa.array(
            [(None, None, None, UNREADABLE, None)], ROW_TYPE
        )
    yield from iter_batches() if last_index else [last_batch]


def _iter_declared_cells(
    package: zipfile.ZipFile, sheet: str, headers: Sequence[str]
) -> Iterator[tuple]:
    sheet_part, shared_strings = _find_sheet(package, sheet)
    if sheet_part is None:
        yield None, None, None, NO_SHEET, None
        return
    column_by_header = {}
    for row_no, cells in _rows(package.open(sheet_part), shared_strings):
        if row_no == 1:
            column_by_header = {
                text: column
                for column, (text, _) in sorted(cells.items(), reverse=True)
            }
            continue
        texts, numeric = zip(
            *(
                cells.get(column_by_header.get(header), _EMPTY_CELL)
                for header in headers
            ),
            strict=True,
        )
        if any(texts):
            yield row_no, texts, numeric, None, None
    yield None, None, None, None, [
        header for header in headers if header not in column_by_header
    ]


def _find_sheet(package: zipfile.ZipFile, name: str) -> tuple[str | None, list[str]]:
    """Return the named sheet's part path and the workbook's shared strings, or ``(None, [])`` if it is missing."""
    workbook_part = _read_relationships(package, "")["officeDocument"]
    parts = _read_relationships(package, workbook_part)
    for entry in ElementTree.fromstring(package.read(workbook_part)).iterfind(
        "{*}sheets/{*}sheet"
    ):
        if entry.get("name") == name:
            rel_id = {_strip_namespace(key): value for key, value in entry.items()}[
                "id"
            ]
            items = (
                _iter_elements(package.open(parts["sharedStrings"]), "si")
                if "sharedStrings" in parts
                else ()
            )
            return parts[rel_id], [_read_string_item(item) for item in items]
    return None, []


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of the relationships of ``part``, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    paths = {}
    for rel in ElementTree.fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        paths[rel.attrib["Id"]] = paths[posixpath.basename(rel.attrib["Type"])] = path
    return paths


def _rows(stream, shared_strings: list[str]) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield each row's number and its cells by column. A row or cell without a reference follows the previous one."""
    row_no = 0
    for row in _iter_elements(stream, "row"):
        row_no = int(row.get("r", row_no + 1))
        column = 0
        cells = {}
        if not 0 < row_no <= _MAX_ROW_NO:
            raise ValueError(f"Row number {row_no} is out of range")
        namespace = row.tag.removesuffix("row")
        for cell in row.findall(namespace + "c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            cells[column] = _read_cell_value(cell, namespace, shared_strings)
        yield row_no, cells


def _iter_elements(stream, name: str) -> Iterator[ElementTree.Element]:
    """Yield the XML elements with the given local name, clearing each after use to free memory."""
    tag_suffix = "}" + name
    for _, element in ElementTree.iterparse(stream):
        if element.tag.endswith(tag_suffix):
            yield element
            element.clear()


def _read_cell_value(
    cell: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> Cell:
    cell_type = cell.get("t", "n")
    text = cell.findtext(namespace + "v")
    if cell_type == "inlineStr":
        text = "".join(map(_read_string_item, cell.findall(namespace + "is")))
    elif cell_type == "s" and text:
        text = shared_strings[int(text)]
    return (text, cell_type == "n") if text else _EMPTY_CELL


def _read_string_item(item: ElementTree.Element) -> str:
    """Return a string item's plain text or concatenated rich text runs, excluding phonetic hints."""
    text_tag = item.tag.removesuffix(_strip_namespace(item.tag)) + "t"
    text = "".join(
        node.text or ""
        for child in item
        if _strip_namespace(child.tag) in ("t", "r")
        for node in child.iter(text_tag)
    )
    return _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _strip_namespace(tag: str) -> str:
    return tag.rpartition("}")[2]
