"""Constants and predicates for the server's codes, bitmasks and event subtypes."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.text import equals_any
from fleetlens.sources.snapshot import Snapshot

# Subtype code of the event that reports a new unapproved file.
NEW_UNAPPROVED_SUBTYPE = 1003
# The rule_type of a custom rule.
CUSTOM_RULE_TYPE = 17
# Values of local_state that mean an instance is approved on its host.
LOCALLY_APPROVED_STATES = (1, 4, 7, 8, 11, 12)

# Bitmasks for local_flags, gen_flags, upgrade_state, and synch_flags or refresh_flags, respectively.
HAS_RUN_MASK = 16384
PROGRAM_MASK = 524288
UNINSTALLED_MASK = 8
RESYNC_MASK = 1

# Sentinel value that the server stores for an unset timestamp.
UNSET_TIME = datetime(1900, 1, 1)


@dataclass(frozen=True)
class EventKind:
    """A category of events, identified by subtype label because several codes can share the same label.

    A label matches if it equals, starts with or contains one of the given strings, unless it also contains
    ``without``. Matching is case-insensitive.
    """

    equals: tuple[str, ...] = ()
    starts: tuple[str, ...] = ()
    contains: tuple[str, ...] = ()
    without: str | None = None

    def covers(self, label: str) -> bool:
        label = label.lower()
        return not (self.without and self.without.lower() in label) and (
            any(label.rstrip(" ") == exact_label.lower() for exact_label in self.equals)
            or any(label.startswith(prefix.lower()) for prefix in self.starts)
            or any(substring.lower() in label for substring in self.contains)
        )

    def test(self, snapshot: Snapshot) -> Column:
        """Return a filter for events of this kind, as an IN list of subtype codes to allow predicate pushdown."""
        codes = [
            code
            for code, label in snapshot.codes("event_subtype").items()
            if self.covers(label)
        ]
        numeric_codes = [
            code
            for code in codes
            if code.removeprefix("-").isdecimal() and str(int(code)) == code
        ]
        return F.expr(
            f"subtype IN ({', '.join(numeric_codes)})" if numeric_codes else "false"
        )


NEW_UNAPPROVED_FILE = EventKind(equals=("New unapproved file to computer",))
CUSTOM_RULE_APPROVAL = EventKind(equals=("File approved (custom rule)",))
RULE_APPROVAL = EventKind(
    equals=(
        "File approved (custom rule)",
        "File approved (local approval)",
        "File approved (system update)",
        "File approved (updater)",
    )
)
ANY_APPROVAL = EventKind(starts=("File approved",))

EXECUTION_BLOCK = EventKind(starts=("Execution block",))
ENFORCEMENT = EventKind(
    starts=(
        "Execution block",
        "Execution prompt",
        "Write block",
        "Write prompt",
        "Process termination",
    ),
    contains=("(banned ",),
)
ENFORCEMENT_NOT_ALLOWED = EventKind(
    starts=ENFORCEMENT.starts, contains=ENFORCEMENT.contains, without="allow"
)

DATABASE_ERROR = EventKind(equals=("Agent Database Error",))
AGENT_RESTART = EventKind(equals=("Agent restart",))
CACHE_CHECK_COMPLETE = EventKind(equals=("Cache check complete",))
ERROR_CONTEXT = EventKind(
    equals=(
        "Agent Database Error",
        "Agent restart",
        "Cache check start",
        "Cache check complete",
    ),
    starts=EXECUTION_BLOCK.starts,
)


def subtype_text(snapshot: Snapshot) -> Column:
    """Return the label for an event's subtype code, or null if the server does not define one."""
    return snapshot.decode("event_subtype", "subtype")


def is_new_unapproved() -> Column:
    """Return whether an event reports a new unapproved file, based on its subtype code rather than its label."""
    return F.expr(f"subtype = {NEW_UNAPPROVED_SUBTYPE}")


def is_locally_approved() -> Column:
    """Return whether an instance is approved on its host, or null if its state is unknown."""
    return F.expr(f"local_state IN {LOCALLY_APPROVED_STATES}")


def is_approved(state_column: str = "simple_state") -> Column:
    """Return whether a file or publisher is approved fleet-wide, or null if its state is unknown."""
    return equals_any(state_column, "Approved")


def nullify_zero_id(column: str = "antibody_id") -> Column:
    """Return the file ID, replacing the sentinel value 0 (no file) with null."""
    return F.nullifzero(column)
