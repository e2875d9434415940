"""Immutable models for fixed-width layouts: field positions, validation rules and failure reactions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from enum import StrEnum

# Rule names: the lowercased validationType values.
REQUIRED = "required"
DATE = "date"
LIST = "list"
LENGTH = "checkstringlengthbounds"
REGEX = "regex"
OPTIONAL = "optional"
RULES = (REQUIRED, DATE, LIST, LENGTH, REGEX, OPTIONAL)

LOAD = "Load"
REPORT = "Report"
REJECT = "Reject"
IGNORE = "Ignore"

# Maps each lowercased reactionType to its reaction.
REACTIONS = {
    "reject record": REJECT,
    "report": REPORT,
    "reportandload": REPORT,
    "ignore": IGNORE,
}
REJECT_RECORD = "Reject Record"


class Mode(StrEnum):
    """Controls how rule failures determine a record's verdict.

    ``DOCUMENTED`` uses the most severe failed rule. ``AS_CODED`` reproduces the layers written by
    legacy loads: ignored rules are also checked, year 0000 is valid, an empty code clears a
    failure, and the layout's last field determines whether a failing record is rejected.
    """

    DOCUMENTED = "documented"
    AS_CODED = "as_coded"


class LayoutError(ValueError):
    """Raised when a layout cannot be used to read data."""


@dataclass(frozen=True)
class Field:
    """A field of ``length`` characters starting at 1-based ``position``, with one rule and one reaction."""

    name: str
    position: int
    length: int
    rule: str = OPTIONAL
    code: str = ""
    reaction_type: str = REJECT_RECORD
    list_values: tuple[str, ...] = ()
    min_length: int = 0
    max_length: int = 0
    pattern: str = ""

    @property
    def end(self) -> int:
        return self.position + self.length - 1

    @property
    def reaction(self) -> str:
        return REACTIONS.get(self.reaction_type.lower(), REPORT)

    def is_active(self, mode: Mode = Mode.DOCUMENTED) -> bool:
        """Return whether a failure of this field's rule is recorded as a violation."""
        can_fail = self.rule in RULES and self.rule != OPTIONAL
        return can_fail and (mode == Mode.AS_CODED or self.reaction != IGNORE)


@dataclass(frozen=True)
class RecordType:
    """The schema of one record type, with its fields in layout order."""

    fields: tuple[Field, ...]
    name: str | None = None
    client: str | None = None

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def date_fields(self) -> list[str]:
        return [field.name for field in self.fields if field.rule == DATE]

    @property
    def width(self) -> int:
        return max(field.end for field in self.fields)

    @property
    def legacy_failure_verdict(self) -> str:
        """The verdict assigned to every failing record in ``AS_CODED`` mode."""
        last_field = self.fields[-1]
        return (
            REJECT
            if last_field.reaction_type == REJECT_RECORD and last_field.rule != OPTIONAL
            else REPORT
        )

    def by_name(self) -> dict[str, Field]:
        return {field.name: field for field in self.fields}

    def with_fields(self, fields: Iterable[Field]) -> RecordType:
        return replace(self, fields=tuple(fields))

    def at_offsets_of(self, old_record_type: RecordType) -> RecordType:
        """Return a copy that keeps these fields and rules but uses the positions and lengths of ``old_record_type``.

        Fields missing from ``old_record_type`` get zero length, so their values are always empty.
        """
        old_fields = old_record_type.by_name()
        empty_field = Field("", position=1, length=0)
        source_fields = [
            old_fields.get(field.name, empty_field) for field in self.fields
        ]
        return self.with_fields(
            replace(field, position=source.position, length=source.length)
            for field, source in zip(self.fields, source_fields)
        )


@dataclass(frozen=True)
class Layout:
    """A parsed layout file: its record types and the id of the revision intended to replace it."""

    record_types: tuple[RecordType, ...]
    successor_id: int | None = None

    def record_type(self, name: str | None = None) -> RecordType:
        """Return the first record type with this name, or the first overall if ``name`` is None."""
        for record_type in self.record_types:
            if name is None or record_type.name == name:
                return record_type
        raise LayoutError(f"the layout has no record type named {name!r}")


Catalog = Mapping[int, Layout]


def get_first_record_types(catalog: Catalog) -> dict[int, RecordType]:
    """Map each layout id to its first record type, which is used to parse its feed lines."""
    return {
        layout_id: layout.record_type() for layout_id, layout in sorted(catalog.items())
    }


def get_successor_ids(catalog: Catalog) -> dict[int, int]:
    """Map each layout id to its successor's id, skipping successors that are not in the catalog."""
    return {
        layout_id: layout.successor_id
        for layout_id, layout in sorted(catalog.items())
        if layout.successor_id in catalog
    }
