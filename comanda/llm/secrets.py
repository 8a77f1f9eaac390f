"""Find credentials in whole texts through an index of trigrams.

Each rule is a regular expression. From its mandatory literal parts follows a query: alternatives of trigrams that a
matching text must hold. The postings of those trigrams are intersected into candidate texts for each rule, and only
candidates are searched with the expression itself. Rules without mandatory trigrams search every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``group`` has ``least`` characters or more. Kinds are reported by name."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: A line that begins or ends a private key.
_KEY_LINE = r"-----%s [A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?-----"
#: What may stand between the lines of a key, also of a quoted or escaped one, and what lines consist of.
_KEY_GAP, _BASE64 = r"""[ \t\r\n\\"'>#*|,]""", r"[A-Za-z0-9+/=]"
#: A private key: its headers, long runs of base64 and lines of nothing else, and its end line if that follows. Other text
#: between two such marks is no part of a key. Possessive repeats keep the search linear, and its stack flat.
PRIVATE_KEY = (
    _KEY_LINE % "BEGIN"
    + rf"(?:{_KEY_GAP}*+(?:Proc-Type|DEK-Info|Version|Comment|Charset|Hash): ?[^\r\n\\]*?(?={_KEY_GAP}+(?:{_BASE64}{{16}}|[A-Z][A-Za-z-]+:)))*+"
    + rf"(?:{_KEY_GAP}*+{_BASE64}{{16,}}+|(?:\r?\n|\\n)[ \t>]*+{_BASE64}++(?![^\r\n\\\"]))*+"
    + rf"(?:{_KEY_GAP}*+{_BASE64}{{0,15}}+{_KEY_GAP}*+" + _KEY_LINE % "END" + ")?+"
)

BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
RULES = (
    *BASE_RULES,
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abps]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", PRIVATE_KEY),
)

#: Stands for text that an expression doesn't fix.
GAP = "\0"
#: Character sets up to this size are written out, and so are alternatives up to this number.
MAX_SET, MAX_ALTERNATIVES = 8, 64
#: Matches handled at once.
BLOCK = 128


def _fixed_parts(tree) -> list[str]:
    """The alternatives of a parsed expression in lower case, each with gaps between its fixed parts."""
    found = [""]
    for operation, value in tree:
        match str(operation):
            case "LITERAL" if value < 128:
                parts = [chr(value).lower()]
            case "IN" if len(value) <= MAX_SET and all(str(kind) == "LITERAL" and x < 128 for kind, x in value):
                parts = [chr(x).lower() for _, x in value]
            case "SUBPATTERN":
                parts = _fixed_parts(value[-1])
            case "BRANCH":
                parts = [x for branch in value[1] for x in _fixed_parts(branch)]
            case "MAX_REPEAT" if value[:2] == (0, 1):
                parts = ["", *_fixed_parts(value[2])]
            case "MAX_REPEAT" if value[0]:
                parts = [x + GAP for x in _fixed_parts(value[2])]
            case _:
                parts = [GAP]
        # What is too short for a trigram between two gaps tells alternatives apart to no use.
        found = list(dict.fromkeys(re.sub(rf"{GAP}[^{GAP}]{{0,2}}(?={GAP})", "", a + b) for a, b in product(found, parts)))
        if len(found) > MAX_ALTERNATIVES:
            found = [GAP]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of trigrams, in lower case: every match holds all of one set. None if a match may hold no fixed trigram."""
    sets = {
        frozenset(part[i : i + 3] for part in alternative.split(GAP) for i in range(len(part) - 2))
        for alternative in _fixed_parts(re._parser.parse(pattern))
    }
    return None if frozenset() in sets else sorted((s for s in sets if not any(t < s for t in sets)), key=sorted)


def postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index of ``trigrams`` over ``key`` and ``text``: one row for each trigram and text that holds it."""
    held = F.array(*(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams))
    return texts.select("key", F.lower("text").alias("text")).select("key", F.explode(F.array_compact(held)).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """For each ``key`` in the index, the ``kinds`` whose query its postings satisfy."""

    def satisfied(query: list[frozenset[str]]) -> Column:
        return reduce(or_, (reduce(and_, (F.array_contains("held", t) for t in sorted(s))) for s in query))

    kinds = F.array_compact(F.array(*(F.when(satisfied(query), F.lit(kind)) for kind, query in queries.items())))
    held = index.groupBy("key").agg(F.collect_set("trigram").alias("held"))
    return held.select("key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _fold(items: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Fold an array in blocks: ``step`` turns a state and a block of items into the next state.

    What a state gathers is copied at each step, so folding single items would take time in the square of their number.
    """
    cut = lambda whole: F.transform(F.sequence(F.lit(0), F.floor((F.size(whole) - 1) / BLOCK).cast("int")), lambda k: F.slice(whole, k * BLOCK + 1, BLOCK))
    blocks = F.get(F.transform(F.array(items), cut), 0)
    return F.aggregate(blocks, start, step)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Matches of a rule as (start, order, end, kind), in code points. The texts between matches give the places."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    matches = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length)
    lengths = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length)
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,length:int>>")

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + match["match"]
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"), match["length"].alias("length"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    zipped = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("match"), lengths.alias("length"))
    def add_block(state: Column, block: Column) -> Column:
        join = lambda new: F.struct(new["at"].alias("at"), F.concat(state["found"], new["found"]).alias("found"))
        return F.aggregate(block, F.struct(state["at"].alias("at"), none.alias("found")), add, join)

    found = _fold(zipped, F.struct(F.lit(0).alias("at"), none.alias("found")), add_block)["found"]
    return F.when(F.rlike(text, pattern), F.filter(found, lambda s: s["length"] >= rule.least))


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every document as ``row``, with ``secrets``: its matches in order of start, then of the rules.

    A secret has ``kind``, ``start`` and ``end`` (exclusive), in code points; matches of one rule don't overlap, those
    of different rules may. Null and empty texts have none. Documents are indexed by a hash of id and text, so null and repeated ids
    do no harm, copies spread over all tasks, and documents that share a hash are at worst searched in vain.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    text = F.coalesce(F.col("row.text"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row")).withColumn("key", F.xxhash64(text, "row.doc_id"))
    kinds = F.lit(None).cast("array<string>")
    if indexed:
        trigrams = sorted({t for query in indexed.values() for s in query for t in s})
        found = candidates(postings(rows.select("key", text.alias("text")), trigrams), indexed)
        rows, kinds = rows.join(found.hint("shuffle_hash"), "key", "left"), F.col("kinds")
    spans = [
        F.coalesce(F.when(F.array_contains(kinds, rule.kind), found) if rule.kind in indexed else found, F.array())
        for order, rule in enumerate(rules)
        for found in [_spans(text, rule, order)]
    ]
    secret = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    return rows.select("row", F.transform(F.array_sort(F.concat(*spans)), secret).alias("secrets"))


def redacted(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every run of overlapping secrets replaced by ``mark``."""

    def cut_block(state: Column, block: Column) -> Column:
        first = state["at"]  # where the part of the text that this block needs begins
        far = F.greatest(first, F.array_max(F.transform(block, lambda s: s["end"])))

        def cut(part: Column) -> Column:
            def add(now: Column, s: Column) -> Column:
                before = F.concat(now["text"], F.substring(part, now["at"] - first + 1, s["start"] - now["at"]), F.lit(mark))
                fresh = s["start"] >= now["at"]
                return F.struct(F.greatest(now["at"], s["end"]).alias("at"), F.when(fresh, before).otherwise(now["text"]).alias("text"))

            join = lambda new: F.struct(new["at"].alias("at"), F.concat(state["text"], new["text"]).alias("text"))
            return F.aggregate(block, F.struct(first.alias("at"), F.lit("").alias("text")), add, join)

        return F.get(F.transform(F.array(F.substring(text, first + 1, far - first)), cut), 0)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.char_length(text)))
    done = F.transform(F.array(_fold(secrets, start, cut_block)), rest)
    return F.when(F.size(secrets) > 0, F.get(done, 0)).otherwise(text)
