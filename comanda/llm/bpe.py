"""Encode whole texts to token ids and decode them again, with the vocabulary files of the ``tokenizers`` library.

Texts of ordinary length are encoded where they lie. A longer text is cut into leaves that Spark deals out to all
tasks, so one huge text doesn't hold up a task. The leaves' ids are then joined as a tree: around each join a window
of text is encoded afresh, and grows until it yields a token that the left side has too, and one that the right side
has too. Merges depend on neighbouring tokens only, so the tokens up to the first and from the second are those of
the whole text, and so are those between, which come from the window.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Texts of more characters are encoded in leaves of this length.
LEAF_CHARS = 65_536
#: Characters on each side of a join in the first window; each next window has twice as many.
FIRST_WINDOW = 256
#: Distinct words whose ids a task remembers.
REMEMBERED_WORDS, REMEMBERED_BYTES = 200_000, 32
#: Texts in one batch of results.
RETURNED_AT_ONCE = 64

ENCODED = "doc_id long, n_tokens long, ids binary, decoded string"


class Node(NamedTuple):
    """A stretch of text with its tokens: ids and, in characters of ``text``, where each starts and ends."""

    text: str
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@functools.lru_cache(maxsize=2)
def load(vocabulary: str) -> Tokenizer:
    """The tokenizer of a vocabulary file's content, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_node(tokenizer: Tokenizer, text: str) -> Node:
    encoding = tokenizer.encode(text, add_special_tokens=False)
    offsets = np.array(encoding.offsets, dtype=np.int64).reshape(-1, 2)
    return Node(text, np.array(encoding.ids, dtype="<u4"), offsets[:, 0], offsets[:, 1])


def _places(node: Node, shift: int = 0) -> dict[tuple[int, int, int], int]:
    """Index of each token by start, end and id, without those that start inside a character."""
    first = np.ones(len(node.ids), dtype=bool)
    first[1:] = node.starts[1:] != node.starts[:-1]
    at = np.flatnonzero(first)
    keys = zip((node.starts[at] + shift).tolist(), (node.ends[at] + shift).tolist(), node.ids[at].tolist(), strict=True)
    return dict(zip(keys, at.tolist(), strict=True))


def join_nodes(tokenizer: Tokenizer, left: Node, right: Node, window: int = FIRST_WINDOW) -> Node:
    """The node of ``left.text + right.text``, with the tokens that the whole text has."""
    cut = len(left.text)
    while True:
        a, b = max(0, cut - window), min(len(right.text), window)
        middle = encode_node(tokenizer, left.text[a:] + right.text[:b])
        inside = _places(middle, a)
        i = p = 0
        q, j = len(middle.ids), len(right.ids)
        if a:
            near = int(np.searchsorted(left.starts, a))
            tail = _places(Node("", left.ids[near:], left.starts[near:], left.ends[near:]))
            p = min((inside[x] for x in tail.keys() & inside.keys()), default=-1)
            i = near + next((tail[x] for x, at in inside.items() if at == p), 0)
        if b < len(right.text):
            near = int(np.searchsorted(right.starts, b))
            head = _places(Node("", right.ids[:near], right.starts[:near], right.ends[:near]), cut)
            q = max((inside[x] for x in head.keys() & inside.keys()), default=-1)
            j = next((head[x] for x, at in inside.items() if at == q), 0)
        if p >= 0 and q > p:
            return Node(
                left.text + right.text,
                np.concatenate([left.ids[:i], middle.ids[p:q], right.ids[j:]]),
                np.concatenate([left.starts[:i], middle.starts[p:q] + a, right.starts[j:] + cut]),
                np.concatenate([left.ends[:i], middle.ends[p:q] + a, right.ends[j:] + cut]),
            )
        if not a and b == len(right.text):  # both texts are empty
            return Node(left.text + right.text, middle.ids, middle.starts, middle.ends)
        window *= 2


def join_tree(tokenizer: Tokenizer, nodes: list[Node]) -> Node:
    """Join neighbours until one node is left."""
    while len(nodes) > 1:
        pairs = [nodes[k : k + 2] for k in range(0, len(nodes), 2)]
        nodes = [join_nodes(tokenizer, *pair) if len(pair) == 2 else pair[0] for pair in pairs]
    return nodes[0]


def keeps_words_apart(tokenizer: Tokenizer) -> bool:
    """Whether ASCII white space only separates words, so that each has the same ids in any text."""
    words = ["Ab", "c,", "'s", "12", "é!"]
    ids = [tokenizer.encode(w, add_special_tokens=False).ids for w in words]
    return all(
        tokenizer.encode(space + space.join(words) + space, add_special_tokens=False).ids == sum(ids, [])
        for space in (" ", "\n", "\t \r\n", "\v\f")
    )


class TextEncoder:
    """Encodes and decodes texts. If the tokenizer keeps words apart, the first words met are encoded only once.

    Only the ids of a word are remembered, as what they decode to takes more memory than time.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.by_word = keeps_words_apart(tokenizer)
        self.known: dict[bytes, bytes] = {}

    def decode(self, ids: bytes) -> str:
        return self.tokenizer.decode(np.frombuffer(ids, dtype="<u4").tolist(), skip_special_tokens=False)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return self._encode([text])[0]
        known, found = self.known, {}
        words = text.encode().split()  # bytes are split at ASCII white space only
        if new := list({w for w in words if w not in known}):
            found = dict(zip(new, self._encode([w.decode() for w in new]), strict=True))
            if len(known) < REMEMBERED_WORDS:
                known.update((w, ids) for w, ids in found.items() if len(w) <= REMEMBERED_BYTES)
        return b"".join([known[w] if w in known else found[w] for w in words])

    def handle(self, text: str) -> tuple[bytes, str]:
        """The ids, and what they decode to."""
        ids = self.encode(text)
        return ids, self.decode(ids)


def _batch(doc_ids: pa.Array, handled: list[tuple[bytes, str]]) -> pa.RecordBatch:
    ids, decoded = zip(*handled, strict=True)
    columns = [doc_ids, pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "decoded"])


def encode(docs: DataFrame, vocabulary: str, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """Token ids of every text, and the text that these ids decode to.

    ``vocabulary`` is the content of a ``tokenizers`` JSON file. Returns one row per input row: ``doc_id``,
    ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``. A null text counts as empty and
    has no tokens; repeated rows and null ids stay as they are; an empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(load(model.value))  # ends with the task, as worker processes live on and run other jobs
        for batch in batches:
            for k in range(0, batch.num_rows, RETURNED_AT_ONCE):
                part = batch.slice(k, RETURNED_AT_ONCE)
                yield _batch(part["doc_id"], [encoder.handle(x.as_py()) for x in part["text"]])

    def leaf(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load(model.value)
        for batch in batches:
            for row in batch.itertuples():
                node = encode_node(tokenizer, row.text)
                yield pd.DataFrame({
                    "row_no": [row.row_no], "doc_id": [row.doc_id], "leaf_no": [row.leaf_no], "text": [row.text],
                    "ids": [node.ids.tobytes()], "starts": [node.starts.tobytes()], "ends": [node.ends.tobytes()],
                })

    def tree(leaves: pa.Table) -> pa.Table:
        encoder = TextEncoder(load(model.value))
        leaves = leaves.sort_by("leaf_no")
        nodes = [
            Node(x["text"], np.frombuffer(x["ids"], "<u4"), np.frombuffer(x["starts"], "<i8"), np.frombuffer(x["ends"], "<i8"))
            for x in leaves.select(["text", "ids", "starts", "ends"]).to_pylist()
        ]
        doc_id = leaves["doc_id"].combine_chunks().slice(0, 1)
        ids = join_tree(encoder.tokenizer, nodes).ids.tobytes()
        return pa.Table.from_batches([_batch(doc_id, [(ids, encoder.decode(ids))])])

    is_long = F.char_length("text") > leaf_chars
    leaves = F.posexplode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{leaf_chars}}}"), F.lit(0)))
    cut = (
        rows.where(is_long)
        .withColumn("row_no", F.monotonically_increasing_id())  # ids may be null or repeat
        .select("row_no", "doc_id", leaves.alias("leaf_no", "text"))
        .repartition("row_no", "leaf_no")
        .mapInPandas(leaf, "row_no long, doc_id long, leaf_no int, text string, ids binary, starts binary, ends binary")
    )
    return rows.where(~is_long).mapInArrow(whole, ENCODED).unionByName(cut.groupBy("row_no").applyInArrow(tree, ENCODED))
