"""Guest surveys: flattening submissions, scoring and Net Promoter reports.

Submissions arrive nested (a response row with its ``answers`` array). Work
that concerns one response stays inside its row with higher-order array
functions; only the scoring joins answers with the (small) question table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.functions.joins import bounded
from comanda.functions.text import WHITESPACE_CLASS, strip_text

PROMOTER, PASSIVE, DETRACTOR = "promoter", "passive", "detractor"
UNANSWERED = "-"
_INTEGER = rf"^{WHITESPACE_CLASS}*[+-]?[0-9]+{WHITESPACE_CLASS}*$"


def flat_responses(responses: DataFrame) -> DataFrame:
    """The responses table: id, restaurant_id, receipt_ref, created_at."""
    return responses.select("id", "restaurant_id", "receipt_ref", "created_at")


def flat_answers(responses: DataFrame) -> DataFrame:
    """One row per answer, keeping its 0-based place in the submission."""
    exploded = responses.select(
        F.col("id").alias("response_id"), "restaurant_id", "receipt_ref", F.posexplode("answers").alias("position", "a")
    )
    return exploded.select(
        F.col("a.id").alias("id"),
        "response_id",
        F.col("position").cast("int").alias("position"),
        F.col("a.question_id").alias("question_id"),
        F.col("a.answer_text").alias("answer_text"),
        "restaurant_id",
        "receipt_ref",
    )


def segment(score):
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score >= 9, F.lit(PROMOTER))
        .when(score >= 7, F.lit(PASSIVE))
        .otherwise(F.lit(DETRACTOR))
    )


def response_scores(responses: DataFrame, questions: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Each response's score (first integer answer, by answer id, to a score question) and segment."""
    score_q = questions.where(F.col("question_type") == "score").select(F.col("id").alias("question_id"))
    answers = flat_answers(responses).where(F.col("answer_text").rlike(_INTEGER))
    scored = (
        answers.join(bounded(score_q), "question_id", "left_semi")
        .withColumn("value", strip_text(F.col("answer_text")).try_cast("int"))
        .where(F.col("value").isNotNull())
        .groupBy("response_id")
        .agg(F.min_by("value", "id").alias("score"))
    )
    rest = restaurants.select(
        F.col("id").alias("restaurant_id"), "company_id", F.col("name").alias("restaurant_name")
    )
    return (
        flat_responses(responses)
        .join(scored, F.col("id") == F.col("response_id"), "left")
        .join(bounded(rest), "restaurant_id", "left")
        .select(
            "id", "company_id", "restaurant_id", "restaurant_name", "receipt_ref", "created_at",
            "score", segment(F.col("score")).alias("segment"),
        )
    )


def _round_half_even(num, den, decimals: int):
    """num / den rounded to ``decimals`` places, exact halves to even (integers in, double out)."""
    scale = 10**decimals
    n = (num * scale).cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    rem = F.pmod(n, d)
    fl = (n - rem) / d
    up = (rem * 2 > d) | ((rem * 2 == d) & (F.pmod(fl, F.lit(2)) == 1))
    return ((fl + F.when(up, 1).otherwise(0)) / scale).cast("double")


def nps_summary(scores: DataFrame, by=("company_id",), with_pcts: bool = True) -> DataFrame:
    """Segment counts and NPS = 100 x (promoters - detractors) / all responses, to 1 decimal."""
    agg = scores.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("segment") == PROMOTER).alias("promoters"),
        F.count_if(F.col("segment") == PASSIVE).alias("passives"),
        F.count_if(F.col("segment") == DETRACTOR).alias("detractors"),
    )
    cols = [*by, "total", "promoters", "passives", "detractors"]
    if with_pcts:
        cols += [
            (F.col(c) * 100.0 / F.col("total")).alias(f"{c[:-1]}_pct") for c in ("promoters", "passives", "detractors")
        ]
    nps = _round_half_even((F.col("promoters") - F.col("detractors")) * 100, F.col("total"), 1)
    return agg.select(*cols, nps.alias("nps_score"))


def nps_by_scope(scores: DataFrame) -> DataFrame:
    """NPS for each tenant (scope 'total') and each restaurant with responses."""
    branch = scores.withColumn("scope", F.col("restaurant_id").cast("string"))
    total = scores.withColumn("scope", F.lit("total"))
    return nps_summary(branch.unionByName(total), by=("company_id", "scope"), with_pcts=False)


def answer_matrix(responses: DataFrame, questions: DataFrame, restaurants: DataFrame) -> DataFrame:
    """One row per response: its last answer (largest answer id) to each of the tenant's questions.

    ``answers`` maps every question id of the tenant to the answer text (NULL
    kept) or '-' when unanswered; ``question_ids`` lists them by display order
    (NULLs last, ties by id). Built inside each row: no shuffle of answers.
    """
    ordered = questions.groupBy("company_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("display_order").isNull().alias("_nulls_last"),
                    F.col("display_order").alias("_order"),
                    F.col("id").alias("_id"),
                )
            )
        ).alias("_qs")
    ).select("company_id", F.transform("_qs", lambda q: q["_id"]).alias("question_ids"))
    rest = restaurants.select(F.col("id").alias("restaurant_id"), "company_id")
    with_q = responses.join(bounded(rest), "restaurant_id", "left").join(bounded(ordered), "company_id", "left")
    qids = F.coalesce(F.col("question_ids"), F.array().cast("array<bigint>"))

    def last_answer(q):
        hits = F.filter("answers", lambda a: a["question_id"] == q)
        best = F.array_max(F.transform(hits, lambda a: F.struct(a["id"].alias("id"), a["answer_text"].alias("t"))))
        return F.when(best.isNull(), F.lit(UNANSWERED)).otherwise(best["t"])

    entries = F.transform(qids, lambda q: F.struct(q.alias("key"), last_answer(q).alias("value")))
    return with_q.select(
        "id",
        "company_id",
        "created_at",
        F.map_from_entries(entries).alias("answers"),
        qids.alias("question_ids"),
    )


def question_report(matrix: DataFrame, questions: DataFrame) -> DataFrame:
    """Number and share of a tenant's responses by their answer to each question of an :func:`answer_matrix`.

    Answers are stripped; blank, NULL and missing ones count as '-'. ``pct`` refers to all responses of the tenant.
    """
    given = matrix.select("company_id", F.explode("answers").alias("question_id", "text"))
    answer = F.coalesce(F.nullif(strip_text(F.col("text")), F.lit("")), F.lit(UNANSWERED))
    counts = given.groupBy("company_id", "question_id", answer.alias("answer")).agg(F.count("*").alias("responses"))
    totals = matrix.groupBy("company_id").agg(F.count("*").alias("_all"))
    asked = questions.select(F.col("id").alias("question_id"), "question_text", "question_type")
    rows = counts.join(totals, "company_id").join(asked, "question_id")
    pct = (F.col("responses") * 100 / F.col("_all")).alias("pct")
    return rows.select("question_id", "answer", "company_id", "question_text", "question_type", "responses", pct)


def ticket_links(scores: DataFrame, mapped: DataFrame) -> DataFrame:
    """The ticket that each scored response rates: its columns with ``order_ref``, for responses that name a known ticket.

    Guests type the number with spaces or a leading '#'. Tickets are those of the response's own restaurant.
    """
    typed = strip_text(F.regexp_replace(strip_text(F.col("receipt_ref")), "^#", ""))
    tickets = mapped.where(F.col("order_ref") != "").select("restaurant_id", "order_ref").distinct()
    return scores.withColumn("order_ref", typed).join(tickets, ["restaurant_id", "order_ref"])


def nps_by_product(links: DataFrame, mapped: DataFrame) -> DataFrame:
    """Net Promoter Score of every product over the responses to tickets that hold it, each counted once per name."""
    sold = mapped.select("restaurant_id", "order_ref", "name").distinct()
    return nps_summary(links.join(sold, ["restaurant_id", "order_ref"]), by=("company_id", "name"), with_pcts=False)
