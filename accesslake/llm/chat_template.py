"""A chat template for delimiting turns in training text and parsing them back out."""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    split_part,
    struct,
    transform,
    when,
)

_STRIDE_CHARS = 256


@dataclass(frozen=True)
class ChatTemplate:
    r"""Formats each turn as `turn_start`, the role, `text_start`, the text and `turn_end`.

    These delimiters and the `reserved` strings are escaped in roles and text by inserting a
    backslash after their first character, as in `<\/s>`. Already escaped sequences get an extra
    backslash, so escaping is reversible. All other text, including backslashes, is unchanged.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self._controls
        if len(set(controls)) < len(controls) or any(
            len(c) < 2 or "\\" in c for c in controls
        ):
            raise ValueError(
                "control strings must differ, have two characters and no backslash"
            )
        for outer, inner in product(controls, controls):
            overlaps = any(
                inner.startswith(outer[pos : pos + 2]) for pos in range(1, len(outer))
            )
            if overlaps or (outer != inner and outer.startswith(inner)):
                raise ValueError(f"{inner!r} could begin inside {outer!r}")

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def _inside_control(self, infix: str) -> str:
        """Build a regex matching `infix` between a control string's first character and the rest."""
        return "|".join(
            rf"(?<=\Q{control[0]}\E){infix}(?=\\*+\Q{control[1:]}\E)"
            for control in self._controls
        )

    def _rewrite(self, text: Column, infix: str, replacement: str) -> Column:
        may_contain_control = lit(False)
        for first_char in sorted({control[0] for control in self._controls}):
            may_contain_control |= text.contains(first_char)
        rewritten = regexp_replace(text, self._inside_control(infix), replacement)
        return when(may_contain_control, rewritten).otherwise(text)

    def escape(self, text: Column) -> Column:
        return self._rewrite(text, "", r"\\")

    def unescape(self, text: Column) -> Column:
        return self._rewrite(text, r"\\", "")

    def header(self, role: Column) -> Column:
        return concat(lit(self.turn_start), self.escape(role), lit(self.text_start))

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into an array of (role, text) structs."""

        def parse_turn(turn: Column) -> Column:
            role, rest = (
                split_part(turn, lit(self.text_start), lit(n)) for n in (1, 2)
            )
            text = left(rest, length(rest) - len(self.turn_end))
            return struct(role.alias("role"), text.alias("text"))

        parts = split(formatted, rf"\Q{self.turn_start}\E")
        return transform(
            transform(F.filter(parts, lambda _, index: index > 0), parse_turn),
            lambda turn: struct(
                *(self.unescape(turn[c]).alias(c) for c in ("role", "text"))
            ),
        )

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Return an array of the unescaped text covered by each loss span."""
        return transform(_extract_substrings(formatted, spans), self.unescape)


def _extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substrings of `text` at `spans` in linear time, regardless of the span count.

    `substr` scans UTF-8 from the start, so each span is extracted from only the chunks it overlaps.
    """

    def extract_span(chunks: Column, span: Column) -> Column:
        bounds = (
            (pos / _STRIDE_CHARS).cast("int")
            for pos in (span.start, span.start + span.length)
        )
        span_chunks = transform(sequence(*bounds), lambda index: get(chunks, index))
        return array_join(span_chunks, "").substr(
            span.start % _STRIDE_CHARS + 1, span.length
        )

    # Wrap the chunks in a single-element array so they are computed once rather than per span.
    wrapped = array(regexp_extract_all(text, lit(f"(?s).{{1,{_STRIDE_CHARS}}}+"), 0))
    return transform(
        wrapped,
        lambda chunks: transform(spans, lambda span: extract_span(chunks, span)),
    )[0]
