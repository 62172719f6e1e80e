"""Serialize conversation turns to text and parse them back, using only Spark SQL expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickvol.functions.numeric import ColumnOrName


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opening``, role, ``separator``, text, ``closing`` and a newline.

    Roles and text are escaped to prevent turn injection. A backslash is inserted after the first character of each
    control string and existing backslashes are doubled, so markers appear only where the template emits them.

    Attributes:
        reserved: additional control strings to escape, such as the tokenizer's special tokens.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self):
        controls = self._controls
        if any(len(control) < 2 or {"\\", "\n"} & set(control) for control in controls):
            raise ValueError(
                "a control string needs two characters or more, and neither backslashes nor line feeds"
            )
        # Reject overlaps that could form a control string across the boundary between a text and a marker.
        overlap = {control[0] for control in controls} & {
            char for control in controls for char in control[1:]
        }
        if overlap or sum(
            control.startswith(prefix) for control in controls for prefix in controls
        ) > len(controls):
            raise ValueError(
                "control strings must not begin with one another, or repeat a first character"
            )

    def header(self, role: ColumnOrName) -> Column:
        """Return the prefix that precedes a turn's text."""
        return F.concat(F.lit(self.opening), self.escape(role), F.lit(self.separator))

    @property
    def footer(self) -> str:
        """The suffix that follows a turn's text."""
        return f"{self.closing}\n"

    def escape(self, text: ColumnOrName) -> Column:
        patterns = (
            f"{_escape_regex(control[0])}(?={_escape_regex(control[1:])})"
            for control in self._controls
        )
        return F.regexp_replace(
            text, "|".join([_escape_regex("\\"), *patterns]), r"$0\\"
        )

    @staticmethod
    def unescape(text: ColumnOrName) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: ColumnOrName) -> Column:
        """Parse formatted text into an array of turns with unescaped ``role`` and ``text`` fields."""

        def parse_turn(turn: Column) -> Column:
            role = F.substr(
                F.substring_index(turn, self.separator, 1), F.lit(len(self.opening) + 1)
            )
            text = F.substring_index(turn, self.separator, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, _escape_regex(self.footer)), ""),
            parse_turn,
        )

    @property
    def _controls(self) -> list[str]:
        return [self.opening, self.separator, self.closing, *self.reserved]


def _escape_regex(text: str) -> str:
    """Return a Java regex that matches ``text`` literally."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)
