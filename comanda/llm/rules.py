"""A ledger of quality rules: measure and judge every document once, then apply any policy to the stored bits.

Each rule owns one bit. The ledger keeps, for every document, the bits of the rules that it fails and the measurements
behind them. A policy is a named set of rules, so a new policy, or the effect of leaving a rule out, needs only
bitwise operations on the ledger and never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 8
SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")

#: A document fails a rule where the condition on its measurements holds. The position gives the bit: only append.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 10 * word_chars",
    "capitals": "100 * n_capitals > 50 * word_chars",
    "repeated_lines": "n_lines >= 5 AND 100 * n_dup_lines > 50 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 25 * n_words",
}
#: Published versions of the policy. A version never changes; add a new one.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "2026-07": ("few_words", "repeated_words", "symbols", "capitals", "repeated_lines", "word_length"),
}
CURRENT = "2026-07"


def repeated_window_words(words: list[bytes], length: int = WINDOW_WORDS) -> int:
    """Number of words inside windows of ``length`` words, a power of 2, that occur twice or more."""
    if len(words) <= length:
        return 0
    numbers: dict[bytes, int] = {}
    windows = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    step = 1
    while step < length:  # number the distinct windows of 2, 4, ... words
        pairs = windows[:-step] * len(words) + windows[step:]
        _, windows, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(counts) == len(pairs):
            return 0
        step *= 2
    starts = np.flatnonzero(counts[windows] > 1)
    return int(np.minimum(np.diff(starts, append=len(words)), length).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The :data:`MEASURES` of a text; a null text has no words and no lines."""
    data = (text or "").encode()
    words = data.split()  # bytes are split at ASCII white space only
    lines = [line for line in data.split(b"\n") if line.strip()]
    without = lambda chars: len(data) - len(data.translate(None, chars))
    return (
        len(words), len(text or "") - without(SPACE), without(SYMBOLS), without(CAPITALS),
        len(lines), len(lines) - len(set(lines)), repeated_window_words(words),
    )


def mask(names: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(1 << k for k, name in enumerate(RULES) if name in names)


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``failures`` (one bit for each rule that the document fails) and the measurements, a row per input row.

    Null and empty texts measure 0 and so fail ``few_words``. Null and repeated ids stay as they are.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([measure(x.as_py()) for x in batch["text"]], dtype=np.int64).reshape(-1, len(MEASURES))
            columns = [pa.array(values[:, k]) for k in range(len(MEASURES))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", *MEASURES])

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measured, ", ".join(f"{c} long" for c in ("doc_id", *MEASURES)))
    bits = [F.when(F.expr(condition), F.lit(1 << k)).otherwise(0) for k, condition in enumerate(RULES.values())]
    return rows.select("doc_id", sum(bits[1:], bits[0]).cast("long").alias("failures"), *MEASURES)


def passes(policy: str = CURRENT) -> Column:
    """Whether a ledger row fails no rule of a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(ledger_rows: DataFrame, policy: str = CURRENT) -> DataFrame:
    """What each rule of a policy does: ``rule``, documents ``failed``, and ``only_here``, those it alone rejects.

    Documents are first counted by their bits, so what follows handles one row for each set of failures.
    """
    all_bits = mask(POLICIES[policy])
    counted = ledger_rows.groupBy(F.col("failures").bitwiseAND(F.lit(all_bits)).alias("bits")).agg(F.count("*").alias("docs"))
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(mask((name,))).alias("bit")) for name in POLICIES[policy]))
    each = counted.select("bits", "docs", F.inline(rules))
    sum_where = lambda condition: F.sum(F.when(condition, F.col("docs")).otherwise(0))
    return each.groupBy("rule").agg(
        sum_where(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("failed"),
        sum_where(F.col("bits") == F.col("bit")).alias("only_here"),
    )
