"""Quality rules as a short-circuit cascade.

A text is kept if no rule rejects it. The rules differ widely in cost (one
pass over the bytes against a table of all word triples) and in how much
they reject, so their order is chosen from a sample: the rule that rejects
most texts per second goes first and later rules see only what is left.
The order changes the time a run takes and never its result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import WHITE_SPACE, in_small_batches, utf8

SYMBOLS = b"#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Text:
    """One text and its measures, each computed when first asked for."""

    def __init__(self, data: bytes):
        self.data = data

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.data.translate(None, WHITE_SPACE).decode("utf-8", "replace"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines holding a word that equal an earlier line."""
        lines = [line for line in self.data.split(b"\n") if line.strip()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words covered by three-word windows that occur twice or more."""
        windows = list(zip(self.words, self.words[1:], self.words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        first: dict[tuple, int] = {}
        covered = bytearray(self.n_words)
        for at, window in enumerate(windows):
            seen = first.setdefault(window, at)
            if seen != at:
                covered[at:at + 3] = covered[seen:seen + 3] = b"\1\1\1"
        return sum(covered)

    @cached_property
    def n_capital_words(self) -> int:
        """Words whose Latin letters are all capitals."""
        return sum(map(bytes.isupper, self.words))


@dataclass(frozen=True)
class Rule:
    """Rejects a text for one named reason."""

    name: str
    rejects: Callable[[Text], bool]


TOO_SHORT = Rule("fewer than 50 words", lambda t: t.n_words < 50)
REPEATS_ITSELF = Rule("over half of the words in repeated triples",
                      lambda t: 100 * t.n_repeat_words > 50 * t.n_words)

#: The rules of a standard run. Limits are wide: a text that people wrote to
#: be read passes them in any language that separates words by blanks.
RULES = (
    TOO_SHORT,
    REPEATS_ITSELF,
    Rule("over one symbol in five words", lambda t: 5 * t.n_symbols > t.n_words),
    Rule("words of under 2 or over 20 characters on average",
         lambda t: not 2 * t.n_words <= t.word_chars <= 20 * t.n_words),
    Rule("over half of the lines repeated",
         lambda t: 2 * t.n_dup_lines > t.data.count(b"\n") + 1),
    Rule("over half of the words in capitals", lambda t: 2 * t.n_capital_words > t.n_words),
)


def rule_order(texts: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text",
               sample_rows: int = 400) -> list[Rule]:
    """``rules`` by rejected texts per second, highest first.

    Each rule runs alone over ``sample_rows`` texts, which the driver takes
    from the first partitions. Without rows the rules keep their order.
    """
    sample = [(row[0] or "").encode("utf-8", "replace") for row in
              texts.select(F.col(text_col)).limit(sample_rows).collect()]

    def rejected_per_second(rule: Rule) -> float:
        fresh = [Text(data) for data in sample]
        began = time.perf_counter()
        return sum(map(rule.rejects, fresh)) / max(time.perf_counter() - began, 1e-9)

    return sorted(rules, key=rejected_per_second, reverse=True)


def passes(text: Text, ordered: Sequence[Rule]) -> bool:
    return not any(rule.rejects(text) for rule in ordered)


def kept_by(ordered: Sequence[Rule], text: Column) -> Column:
    """True where no rule rejects ``text`` (null counts as empty)."""
    @F.arrow_udf("boolean")
    def keep(texts: pa.Array) -> pa.Array:
        return pa.array([passes(Text(data), ordered) for data in utf8(texts)], pa.bool_())

    return keep(text)


def keep_good(documents: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """The rows of ``documents`` whose text no rule rejects, with all their columns.

    Null and empty texts count as texts without words. Repeated rows are
    judged each by itself; an empty table stays empty.
    """
    return in_small_batches(documents).where(kept_by(rule_order(documents, rules, text_col), F.col(text_col)))


def quality_report(documents: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per row of ``documents``: id, the five measures, the two verdicts.

    ``base_failed``: the text has under 50 words or repeats itself in over
    half of them. ``kept``: that is not so and no rule rejects the text.
    Null texts count as empty; other columns of the input are not read.
    """
    ordered = rule_order(documents, rules, text_col)

    @F.arrow_udf(", ".join(f"{name} long" for name in MEASURES) + ", base_failed boolean, kept boolean")
    def judge(texts: pa.Array) -> pa.Array:
        columns: list[list] = [[] for _ in range(len(MEASURES) + 2)]
        for data in utf8(texts):
            text = Text(data)
            failed = TOO_SHORT.rejects(text) or REPEATS_ITSELF.rejects(text)
            for column, value in zip(columns, (*(getattr(text, name) for name in MEASURES),
                                               failed, not failed and passes(text, ordered))):
                column.append(value)
        kinds = [pa.int64()] * len(MEASURES) + [pa.bool_()] * 2
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          [*MEASURES, "base_failed", "kept"])

    return in_small_batches(documents).select(F.col(id_col), judge(F.col(text_col)).alias("found")).select(id_col, "found.*")
