"""Classify the files in a received bundle folder by report or console export type."""

import re
from collections.abc import Mapping

from fleetlens.jobs import headers
from fleetlens.jobs.bundle import REPORTS, resolve_report_keywords
from fleetlens.session import run_in_parallel
from fleetlens.storage.location import Location

# Maps each console export's table name to the keyword that identifies it in a file name.
CONSOLE_KEYWORDS = {"console_computers": "computers", "console_custom_rules": "custom"}

_OPTIONAL_PLURAL_REGEX = "(?:ies|[ie]?s|[ey])?"

# The fleet load report's file name varies, so it is also detected by the headers of any of these result sets.
_LOAD_REPORT = "fleet_load_report"
_LOAD_HEADERS = (
    headers.AGENT_SYNC,
    headers.HOST_LOAD,
    headers.QUEUE_BACKLOG,
    headers.DAILY_THROUGHPUT,
)

# Bytes to scan for headers when the file name is inconclusive. A text report is only a few kilobytes.
_SNIFF_BYTES = 2**20


class ReportFiles:
    """The non-hidden files in a folder and its immediate subfolders, classified by content type.

    Reports are matched by format and keyword, ignoring case, spaces, underscores and plurals. A CSV or TXT file is
    a console export if its name contains one of :data:`CONSOLE_KEYWORDS`. If a name matches both, the header decides.
    """

    def __init__(self, folder: Location, keywords: Mapping[str, str] | None = None):
        self._patterns = {
            name: _compile_keyword_pattern(keyword)
            for name, keyword in resolve_report_keywords(keywords).items()
        }
        if not folder.exists():
            raise ValueError(f"there is no bundle at {folder}")
        self.folder = folder
        self.names = [
            name
            for entry in folder.glob("[^_.]*")
            for name in [f"{entry.name}/{file.name}" for file in entry.glob("[^_.]*")]
            or [entry.name]
        ]
        self._contents = run_in_parallel(folder.spark, self._content_of, self.names)

    def holding(self, content_type: str) -> list[str]:
        """Return the relative paths of the files classified as the given report or console export."""
        return [
            path
            for path, detected_type in zip(self.names, self._contents)
            if detected_type == content_type
        ]

    def _content_of(self, path: str) -> str | None:
        normalized_name = _normalize_name(path.split("/")[0])
        extension = path.rpartition(".")[2].lower()
        candidates = (report for report in REPORTS if report.file_format == extension)
        report = next(
            (
                report
                for report in candidates
                if self._patterns[report.name].search(normalized_name)
            ),
            None,
        )
        console_matches = {
            normalized_name.find(word): table
            for table, word in CONSOLE_KEYWORDS.items()
            if word in normalized_name
        }
        if (
            console_matches
            and extension in ("csv", "txt")
            and not (report and self._shows(path, report.headers))
        ):
            return console_matches[min(console_matches)]
        if report is None and extension == "rpt" and self._shows(path, *_LOAD_HEADERS):
            return _LOAD_REPORT
        return report and report.name

    def _shows(self, path: str, *tables: Mapping[str, str]) -> bool:
        """Return whether a line near the start of the file contains all the headers of any of the given tables."""
        lines = (
            (self.folder / path)
            .read_start(_SNIFF_BYTES)
            .decode(errors="replace")
            .splitlines()
        )
        return any(
            all(title in line for title in table.values())
            for table in tables
            for line in lines
        )


def _normalize_name(text: str) -> str:
    return re.sub(r"[\W_]", "", text.lower())


def _compile_keyword_pattern(keyword: str) -> re.Pattern:
    stems = (
        re.sub(rf"(?<=..){_OPTIONAL_PLURAL_REGEX}$", "", word)
        for word in re.findall(r"[^\W_]+", keyword.lower())
    )
    return re.compile("".join(stem + _OPTIONAL_PLURAL_REGEX for stem in stems))
