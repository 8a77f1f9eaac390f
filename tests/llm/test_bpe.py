import gc
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from comanda.llm import bpe
from comanda.llm.queries import word_bpe_vocabulary

ODD = ["", None, " ", "don't 'S's's", "é ́x \x1c\x85 y", "<|endoftext|>a<|starto", "ΑΣ Σ ß İ", "\U0001f600" * 3, "a b\tc\vd"]


def expected(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("leaf_chars", [bpe.LEAF_CHARS, 7])
def test_ids_and_decoded_text_are_those_of_the_library(make_docs, leaf_chars):
    tokenizer = bpe.load(word_bpe_vocabulary())
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("abet'sé ß9.\U0001f600́\n", k=n)) for n in (50, 300, 3000)] + ["same words"] * 2
    docs = make_docs([(k if k else None, text) for k, text in enumerate(texts)])
    rows = bpe.encode(docs, word_bpe_vocabulary(), leaf_chars).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids, decoded = expected(tokenizer, texts[row.doc_id or 0])
        assert (bytes(row.ids), row.decoded, row.n_tokens) == (ids, decoded, len(ids) // 4)


def test_only_short_words_are_remembered():
    encoder = bpe.TextEncoder(bpe.load(word_bpe_vocabulary()))
    text = "short " + " ".join(f"{k}" + "a" * 300 for k in range(20))
    assert encoder.handle(text)[0] == encoder.handle(text)[0] == expected(encoder.tokenizer, text)[0]
    assert set(encoder.known) == {b"short"}


def test_remembered_words_take_little_memory():
    encoder = bpe.TextEncoder(bpe.load(word_bpe_vocabulary()))
    tracemalloc.start()
    try:
        for k in range(0, 250_000, 5_000):
            encoder.handle(" ".join(f"w{n}" for n in range(k, k + 5_000)))
        assert tracemalloc.get_traced_memory()[0] < 40e6
    finally:
        tracemalloc.stop()


def test_worker_processes_forget_the_words_after_a_task(spark, make_docs):
    def kept(batches):
        list(batches)
        yield pa.RecordBatch.from_pydict({"n": [sum(isinstance(x, bpe.TextEncoder) for x in gc.get_objects())]})

    assert bpe.encode(make_docs([(k, f"word{k} other") for k in range(100)]), word_bpe_vocabulary()).count() == 100
    assert {r.n for r in spark.range(100).repartition(16).mapInArrow(kept, "n long").collect()} == {0}


def test_empty_table(make_docs):
    assert bpe.encode(make_docs([]), word_bpe_vocabulary()).collect() == []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_joined_halves_of_unsplit_text_equal_the_whole(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rng = random.Random(2)
    for alphabet in ("ab", "thein", "aaab", "0af", "=-*", "étß", "\U0001f600\U0001f44d", "日本語的"):
        for _ in range(40):
            text = "".join(rng.choices(alphabet, k=rng.randint(2, 400)))
            nodes = [bpe.encode_node(tokenizer, text[k : k + 37]) for k in range(0, len(text), 37)]
            while len(nodes) > 1:
                nodes = [bpe.join_nodes(tokenizer, nodes[0], nodes[1], window=4), *nodes[2:]]
            assert nodes[0].ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
