"""Helpers for building small ``.xlsx`` files in tests."""

import io
import zipfile
from dataclasses import dataclass
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

SPREADSHEETML_XMLNS = (
    'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
)
OFFICE_RELATIONSHIPS_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
PACKAGE_RELATIONSHIPS_XMLNS = (
    'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
)

PLAIN, BUILT_IN_DATE, CUSTOM_DATE, BUILT_IN_TIME, MONEY, ELAPSED = range(6)
STYLES_XML = f"""<styleSheet {SPREADSHEETML_XMLNS}><numFmts>
<numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/>
<numFmt numFmtId="165" formatCode="[Red]#,##0.00 &quot;dollars&quot;"/>
<numFmt numFmtId="166" formatCode="[h]"/>
</numFmts><cellStyleXfs><xf numFmtId="22"/></cellStyleXfs><cellXfs>
<xf/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="21"/><xf numFmtId="165"/><xf numFmtId="166"/>
</cellXfs></styleSheet>"""


@dataclass
class Raw:
    """A cell defined by its raw inner XML and attributes."""

    body: str
    attributes: str = ""


def build_styled_cell(value: float, style: int) -> Raw:
    return Raw(f"<v>{value!r}</v>", f's="{style}"')


def _build_text_xml(value: str) -> str:
    return '<t xml:space="preserve">' + escape(value).replace("\r", "_x000D_") + "</t>"


def build_workbook(
    sheets: dict[str, list], *, shared: bool = True, from_1904: bool = False
) -> bytes:
    """Build a workbook from each sheet's rows, header first. None cells and empty rows are omitted."""
    shared_strings = []

    def build_cell(value) -> Raw:
        if isinstance(value, datetime):
            epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
            return build_styled_cell((value - epoch) / timedelta(days=1), BUILT_IN_DATE)
        if isinstance(value, str) and shared:
            shared_strings.append(value)
            return Raw(f"<v>{len(shared_strings) - 1}</v>", 't="s"')
        if isinstance(value, str):
            return Raw(f"<is>{_build_text_xml(value)}</is>", 't="inlineStr"')
        return value if isinstance(value, Raw) else build_styled_cell(value, PLAIN)

    def build_row_xml(row_number: int, values) -> str:
        cells = {
            f"{_get_column_letters(index)}{row_number}": build_cell(v)
            for index, v in enumerate(values)
            if v is not None
        }
        body = "".join(
            f'<c r="{address}" {c.attributes}>{c.body}</c>'
            for address, c in cells.items()
        )
        return f'<row r="{row_number}">{body}</row>'

    parts = {"xl/styles.xml": STYLES_XML}
    sheets_xml = ""
    relationships = {"styles": ("styles", "styles.xml")}
    for index, (name, rows) in enumerate(sheets.items()):
        rows_xml = "".join(
            build_row_xml(row_number, values)
            for row_number, values in enumerate(rows, 1)
            if values
        )
        parts[f"xl/tabs/{index}.xml"] = (
            f"<worksheet {SPREADSHEETML_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        relationships[f"tab{index}"] = (
            "worksheet",
            f"/xl/tabs/{index}.xml" if index % 2 else f"tabs/{index}.xml",
        )
        sheets_xml += f'<sheet name="{name}" sheetId="{index + 1}" r:id="tab{index}"/>'
    if shared:
        parts["xl/strings.xml"] = (
            f"<sst {SPREADSHEETML_XMLNS}>{''.join(f'<si>{_build_text_xml(s)}</si>' for s in shared_strings)}</sst>"
        )
        relationships["strings"] = ("sharedStrings", "strings.xml")
    parts["xl/workbook.xml"] = (
        f'<workbook {SPREADSHEETML_XMLNS} xmlns:r="{OFFICE_RELATIONSHIPS_URI}"><workbookPr date1904="{int(from_1904)}"/>'
        f"<sheets>{sheets_xml}</sheets></workbook>"
    )
    parts["xl/_rels/workbook.xml.rels"] = _build_relationships_xml(relationships)
    parts["_rels/.rels"] = _build_relationships_xml(
        {"book": ("officeDocument", "xl/workbook.xml")}
    )
    return zip_parts(parts)


def zip_parts(parts: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def replace_workbook_part(
    workbook: bytes, part_name: str, replacement: str | bytes
) -> bytes:
    """Return a copy of the workbook with the named part replaced."""
    with zipfile.ZipFile(io.BytesIO(workbook)) as archive:
        return zip_parts(
            {part: archive.read(part) for part in archive.namelist()}
            | {part_name: replacement}
        )


def _build_relationships_xml(relationships: dict[str, tuple[str, str]]) -> str:
    entries = [
        f'<Relationship Id="{rel_id}" Type="{OFFICE_RELATIONSHIPS_URI}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    ]
    return f"<Relationships {PACKAGE_RELATIONSHIPS_XMLNS}>{''.join(entries)}</Relationships>"


def _get_column_letters(index: int) -> str:
    return (_get_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )
