"""Spreadsheet cell type inference. Dates are stored as numbers and identified only by style."""

import math
import re
import sys
from dataclasses import dataclass
from datetime import datetime, time, timedelta
from xml.etree import ElementTree

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_KINDS = ("text", "number", "boolean", "date", "datetime", "time", "error")

# IDs of the built-in date and time formats (ECMA-376).
_BUILTIN_FORMAT_IDS = {
    "date": [*range(14, 18), *range(27, 32), 36, 50, 51, 54, 57, 58],
    "time": [*range(18, 22), 32, 33, 45, 47],
    "datetime": [22],
}
# Non-placeholder parts of a format code: quoted and escaped text, padding, colours and locales.
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^]]*\]')
_MILLISECONDS_PER_DAY = 86_400_000
# Excel's 1900 date system includes the nonexistent leap day 29 February 1900.
_EXCEL_1900_LEAP_DAY_SERIAL = 60


def shown_as(format_code: str) -> str:
    """Classify a number format as ``date``, ``time``, ``datetime`` or ``number``.

    Durations such as ``[h]:mm`` are treated as a number of days.
    """
    placeholders = _FORMAT_LITERAL_PATTERN.sub("", format_code.lower()).partition(";")[
        0
    ]
    if "[" in placeholders:
        return "number"
    if re.search("[hs]", placeholders):
        return "datetime" if re.search("[yd]", placeholders) else "time"
    return "date" if re.search("[ymd]", placeholders) else "number"


@dataclass(frozen=True)
class CellTypes:
    """A workbook's mapping from style to cell kind, and whether it uses the 1904 date system."""

    styles: dict[str, str]
    from_1904: bool

    @classmethod
    def parse(cls, workbook_xml: bytes, styles_xml: bytes) -> "CellTypes":
        """Parse the date system and styles. Numbers stay numeric if the styles are unreadable."""
        settings = ElementTree.fromstring(workbook_xml).find("{*}workbookPr")
        from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        try:
            styles = ElementTree.fromstring(styles_xml)
        except ElementTree.ParseError:
            return cls({}, from_1904)
        formats = {
            str(fmt_id): kind
            for kind, fmt_ids in _BUILTIN_FORMAT_IDS.items()
            for fmt_id in fmt_ids
        }
        for custom_fmt in styles.iterfind("{*}numFmts/{*}numFmt"):
            formats[custom_fmt.get("numFmtId")] = shown_as(
                custom_fmt.get("formatCode", "")
            )
        style_fmt_ids = (
            style.get("numFmtId") for style in styles.iterfind("{*}cellXfs/{*}xf")
        )
        return cls(
            {
                str(i): formats.get(fmt_id, "number")
                for i, fmt_id in enumerate(style_fmt_ids)
            },
            from_1904,
        )

    def read(self, cell: ElementTree.Element, text: str) -> tuple[str, str]:
        """Return a cell's kind and value, with JSON numbers and booleans and ISO 8601 dates/times.

        Formulas use their cached result. Numbers outside the valid date range stay numeric
        regardless of style, and values that do not match their declared type fall back to text.
        """
        try:
            match cell.get("t", "n"):
                case "b":
                    return "boolean", (
                        "false" if text.strip() in ("0", "false") else "true"
                    )
                case "e":
                    return "error", text
                case "d":
                    return _format_temporal(
                        datetime.fromisoformat(text).replace(tzinfo=None), "date"
                    )
                case "n" if math.isfinite(float(text)):
                    return self._number(
                        text, self.styles.get(cell.get("s", "0"), "number")
                    )
        except ValueError:
            pass
        return "text", text

    def _number(self, text: str, style: str) -> tuple[str, str]:
        days = float(text)
        epoch = datetime(1899, 12, 31 if days < _EXCEL_1900_LEAP_DAY_SERIAL else 30)
        epoch = datetime(1904, 1, 1) if self.from_1904 else epoch
        if style == "number" or not 0 <= days <= (datetime.max - epoch).days:
            return "number", (
                str(int(text)) if text.lstrip("-").isdigit() else repr(days)
            )
        timestamp = epoch + timedelta(milliseconds=round(days * _MILLISECONDS_PER_DAY))
        if days < 1 and (style == "time" or not self.from_1904):
            return "time", timestamp.time().isoformat()
        return _format_temporal(timestamp, style)


def _format_temporal(timestamp: datetime, style: str) -> tuple[str, str]:
    if style == "date" and timestamp.time() == time():
        return "date", timestamp.date().isoformat()
    return "datetime", timestamp.isoformat()
