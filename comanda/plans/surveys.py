"""Survey reports over the stored tables under ``base``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.operators import surveys as sv
from comanda.plans import inputs
from comanda.session import materialize
from comanda.sources.tables import Tables
from comanda.store import Store


def survey_ingest(spark: SparkSession, base: str) -> DataFrame:
    return sv.flat_answers(Tables(spark, base).nps_responses)


def response_scores(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sv.response_scores(t.nps_responses, t.nps_questions, t.restaurants)


def nps_summary(spark: SparkSession, base: str) -> DataFrame:
    return sv.nps_summary(response_scores(spark, base))


def nps_report(spark: SparkSession, base: str) -> DataFrame:
    return sv.nps_by_scope(response_scores(spark, base))


def survey_answer_matrix(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sv.answer_matrix(t.nps_responses, t.nps_questions, t.restaurants)


def active_answer_matrix(spark: SparkSession, base: str) -> DataFrame:
    """The answer matrix with the questions that are still asked."""
    t = Tables(spark, base)
    return sv.answer_matrix(t.nps_responses, t.nps_questions.where("is_active"), t.restaurants)


def survey_question_report(spark: SparkSession, base: str) -> DataFrame:
    """How guests answered each question that is still asked."""
    return sv.question_report(active_answer_matrix(spark, base), Tables(spark, base).nps_questions)


def run_survey_question_report(spark: SparkSession, base: str, output: str) -> None:
    """Job: publish ``active_answer_matrix`` and ``survey_question_report`` in the store at ``output``."""
    matrix = materialize(active_answer_matrix(spark, base), "active_answer_matrix")
    report = sv.question_report(matrix, Tables(spark, base).nps_questions)
    Store(spark, output).publish(replaced={"active_answer_matrix": matrix, "survey_question_report": report})


def nps_by_product(spark: SparkSession, base: str) -> DataFrame:
    """Net Promoter Score of every product on the tickets that guests rated."""
    mapped = inputs.shared_mapped(spark, base)
    return sv.nps_by_product(sv.ticket_links(response_scores(spark, base), mapped), mapped)


def run_nps_by_product(spark: SparkSession, base: str, output: str) -> DataFrame:
    """Job: publish ``ticket_links`` (the ticket of each response) and ``nps_by_product`` in the store at ``output``."""
    mapped, store = inputs.shared_mapped(spark, base), Store(spark, output)
    links = materialize(sv.ticket_links(response_scores(spark, base), mapped), "ticket-links")
    link = links.select(F.col("id").alias("response_id"), "restaurant_id", "order_ref")
    store.publish(replaced={"ticket_links": link, "nps_by_product": sv.nps_by_product(links, mapped)})
    return store.read("nps_by_product")


def write_survey_tables(spark: SparkSession, base: str, output: str) -> None:
    """Job: publish the flat ``responses`` and ``answers`` in the store at ``output``."""
    responses = Tables(spark, base).nps_responses
    Store(spark, output).publish(replaced={"responses": sv.flat_responses(responses), "answers": sv.flat_answers(responses)})


def run_nps_report(spark: SparkSession, base: str, output: str) -> None:
    """Job: score all responses; publish scores, the NPS report and the answer matrix in the store at ``output``."""
    scores = materialize(response_scores(spark, base), "response_scores")
    tables = {"response_scores": scores, "nps_report": sv.nps_by_scope(scores), "survey_answer_matrix": survey_answer_matrix(spark, base)}
    Store(spark, output).publish(replaced=tables)
