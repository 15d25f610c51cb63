"""Test helpers: an XLSX file builder and a minimal reference parser for the Activities sheet."""

import io
import re
import zipfile
from datetime import date, datetime, timedelta
from xml.dom import minidom
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
HEADERS = ["Activity_Id", "Order_No", "Start", "Hours", "Status"]


class RawCell(str):
    """Raw XML for a cell, with ``{at}`` as a placeholder for the cell address."""


def build_workbook(sheets: dict[str, list[list]], shared: bool = True) -> bytes:
    """Build an XLSX file. Cells are strings, numbers, ``RawCell`` or ``None``; an empty row skips a row number."""
    shared_strings: list[str] = []

    def render_cell(value, address: str) -> str:
        if isinstance(value, RawCell):
            return value.format(at=address)
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(values: list, row_no: int) -> str:
        cells = "".join(
            render_cell(value, f"{chr(ord('A') + column)}{row_no}")
            for column, value in enumerate(values)
        )
        return f'<row r="{row_no}">{cells}</row>' if values else ""

    def render_relationships(*targets: tuple[str, str]) -> str:
        items = (
            f'<Relationship Id="r{n}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{"".join(items)}</Relationships>'

    parts = {}
    for index, rows in enumerate(sheets.values()):
        sheet_data = "".join(
            render_row(values, row_no) for row_no, values in enumerate(rows, start=1)
        )
        parts[f"xl/worksheets/s{index}.xml"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>'
        )
    sheet_entries = "".join(
        f'<sheet name="{name}" sheetId="{n + 1}" r:id="r{n}"/>'
        for n, name in enumerate(sheets)
    )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheet_entries}</sheets></workbook>'
    )
    parts["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{SPREADSHEET_NS}">{"".join(shared_strings)}</sst>'
    )
    parts["_rels/.rels"] = render_relationships(("officeDocument", "xl/workbook.xml"))
    worksheets = [
        ("worksheet", f"worksheets/s{index}.xml") for index in range(len(sheets))
    ]
    parts["xl/_rels/workbook.xml.rels"] = render_relationships(
        *worksheets, ("sharedStrings", "sharedStrings.xml")
    )

    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as package:
        for name, xml in parts.items():
            package.writestr(name, xml)
    return content.getvalue()


def parse_activities(content: bytes | None) -> tuple[str | None, list[tuple]]:
    """Parse the Activities sheet and return the file-level error (or ``None``) and the rows.

    Each row is ``(row_no, activity_id, order_no, start, hours, status, invalid_columns)``.
    """
    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return "unreadable", []
    package = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(package.read(part)).getElementsByTagName(tag)
            if part in package.namelist()
            else []
        )

    def extract_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    sheet_rel_ids = {
        sheet.getAttribute("name"): sheet.getAttribute("r:id")
        for sheet in find_elements("xl/workbook.xml", "sheet")
    }
    if "Activities" not in sheet_rel_ids:
        return "no_sheet", []
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    part = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }[sheet_rel_ids["Activities"]]
    shared_strings = [
        extract_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    cells_by_row: dict[int, dict[str, tuple]] = {}
    for cell in find_elements(f"xl/{part}", "c"):
        cell_type = cell.getAttribute("t")
        raw_value = extract_text(cell, "v")
        text = (
            shared_strings[int(raw_value)]
            if cell_type == "s"
            else extract_text(cell, "t") or raw_value
        )
        column, row_no = re.fullmatch(r"([A-Z]+)(\d+)", cell.getAttribute("r")).groups()
        cells_by_row.setdefault(int(row_no), {})[column] = (
            text or None,
            cell_type == "",
        )
    column_by_header = {}
    for column, (text, _) in cells_by_row.pop(1, {}).items():
        column_by_header.setdefault(text, column)
    rows = {
        row_no: [
            cells.get(column_by_header.get(header), (None, False)) for header in HEADERS
        ]
        for row_no, cells in cells_by_row.items()
    }
    parsed_rows = [
        (row_no, *_parse_activity_row(*cells))
        for row_no, cells in rows.items()
        if any(text for text, _ in cells)
    ]
    return (
        None if set(HEADERS) <= column_by_header.keys() else "missing_header"
    ), parsed_rows


def is_acceptable(content: bytes | None) -> bool:
    file_error, rows = parse_activities(content)
    has_distinct_ids = len({row[1] for row in rows}) == len(rows)
    return (
        file_error in (None, "missing_header")
        and has_distinct_ids
        and not any(row[-1] for row in rows)
    )


def _parse_activity_row(activity, order, start, hours, status) -> tuple:
    start_date = parsed_hours = None
    try:
        if start[0] and start[1]:
            start_date = date(1899, 12, 30) + timedelta(days=int(float(start[0])))
        elif re.fullmatch(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", start[0] or ""):
            start_date = datetime.strptime(start[0], "%d.%m.%Y").date()
    except (ValueError, OverflowError):
        start_date = None
    if hours[0] and (hours[1] or re.fullmatch(r"-?[0-9]{1,12}(\.[0-9]+)?", hours[0])):
        parsed_hours = float(hours[0])
    invalid_flags = {
        "Activity_Id": activity[0] is None,
        "Start": start[0] and start_date is None,
        "Hours": hours[0] and parsed_hours is None,
        "Status": status[0] not in (None, "planned", "running", "done"),
    }
    return (
        activity[0],
        order[0],
        start_date,
        parsed_hours,
        status[0],
        [header for header, is_invalid in invalid_flags.items() if is_invalid],
    )
