"""A declarative chat template with column expressions to format and parse conversations."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    length,
    lit,
    regexp_extract,
    replace,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    url_decode,
    url_encode,
)

START, REJECTED = "start", "rejected"

_HEADERS = {
    "system": "### System: ",
    "user": "### User: ",
    "assistant": "### Assistant: ",
}
_TRANSITIONS = {
    START: {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, loss masking rules and allowed role order for a chat format.

    A turn consists of a role header, the escaped text and ``turn_end``. A role with no header is
    URL-encoded between the prefix and suffix in ``other_header``. Within the text, ``escape`` and
    each of the ``controls`` are replaced by ``escape`` plus a digit to prevent delimiter injection.

    ``transitions`` maps a state and a role to the next state, beginning at ``START``. Undefined
    transitions lead to the terminal ``REJECTED`` state. A conversation is valid if it ends in an
    ``accepting`` state. The loss covers the text of turns by ``loss_roles``, and also their
    ``turn_end`` if ``loss_on_end`` is set.
    """

    headers: Mapping[str, str] = field(default_factory=_HEADERS.copy)
    other_header: tuple[str, str] = ("### Role(", "): ")
    turn_end: str = "</turn>\n"
    controls: tuple[str, ...] = ("###", "</turn>")
    escape: str = "\\"
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=_TRANSITIONS.copy
    )
    accepting: tuple[str, ...] = ("asked", "answered")
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_end: bool = False

    def __post_init__(self) -> None:
        prefixes = [*self.headers.values(), self.other_header[0]]
        if len(self.escape) != 1 or self.escape.isdigit() or len(self.controls) > 9:
            raise ValueError(
                "Need one escape character, not a digit, and nine controls at most"
            )
        if any(
            not text or self.escape in text or text[0].isdigit()
            for text in self.controls
        ):
            raise ValueError(
                "A control cannot be empty, hold the escape or start with a digit"
            )
        for marker in (*prefixes, self.turn_end):
            if not any(control in marker for control in self.controls):
                raise ValueError(
                    f"{marker!r} holds no control string, so a text could forge it"
                )
        if sum(left.startswith(right) for left in prefixes for right in prefixes) > len(
            prefixes
        ):
            raise ValueError("No header may start with another")

    @property
    def states(self) -> list[str]:
        """All states of the state machine."""
        targets = chain.from_iterable(
            edges.values() for edges in self.transitions.values()
        )
        return list(dict.fromkeys([START, REJECTED, *self.transitions, *targets]))

    def step(self, state: Column, role: Column) -> Column:
        """Return the next state after a turn by ``role``."""
        table = _map(
            {name: _map(edges) for name, edges in self.transitions.items() if edges}
        )
        return coalesce(
            try_element_at(try_element_at(table, state), role), lit(REJECTED)
        )

    def segments(self, role: Column, text: Column) -> Column:
        """Return a turn's header, text and end delimiter as structs of ``text`` and ``loss``."""
        prefix, suffix = map(lit, self.other_header)
        fallback = concat(prefix, url_encode(role), suffix)
        is_loss_role = role.isin(*self.loss_roles)
        parts = (
            (coalesce(try_element_at(_map(self.headers), role), fallback), lit(False)),
            (self.escaped(text), is_loss_role),
            (lit(self.turn_end), is_loss_role & lit(self.loss_on_end)),
        )
        return array(
            *(struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def escaped(self, text: Column) -> Column:
        """Escape all control strings and the escape character in ``text``."""
        for literal, code in self._codes():
            text = replace(text, lit(literal), lit(code))
        return text

    def unescaped(self, text: Column) -> Column:
        """Reverse the escaping applied by :meth:`escaped`."""
        for literal, code in reversed(self._codes()):
            text = replace(text, lit(code), lit(literal))
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into one struct of ``role`` and ``text`` per turn."""
        prefix, suffix = map(re.escape, self.other_header)
        known_headers = "|".join(map(re.escape, self.headers.values()))
        header_regex = rf"\A(?:{prefix}([\w.*+%-]*?){suffix}|{known_headers})"
        role_by_header = _map({header: role for role, header in self.headers.items()})

        def parse_turn(turn: Column) -> Column:
            header, encoded_role = (
                regexp_extract(turn, header_regex, group) for group in (0, 1)
            )
            role = coalesce(
                try_element_at(role_by_header, header), url_decode(encoded_role)
            )
            text = self.unescaped(substr(turn, length(header) + 1))
            return struct(role.alias("role"), text.alias("text"))

        turns = split(formatted, re.escape(self.turn_end))
        return transform(F.filter(turns, lambda turn: turn != ""), parse_turn)

    def _codes(self) -> list[tuple[str, str]]:
        literals = (self.escape, *self.controls)
        return [
            (literal, f"{self.escape}{digit}") for digit, literal in enumerate(literals)
        ]


def _map(entries: Mapping[str, str | Column]) -> Column:
    return create_map(*map(lit, chain.from_iterable(entries.items())))
