"""How guests answered the questions that are still asked."""

from comanda.operators import surveys as sv


def test_answers_are_counted_by_question(spark):
    matrix = spark.createDataFrame(
        [(1, {7: " yes ", 8: None}), (1, {7: "yes", 8: ""}), (1, {7: "-", 8: "9.0"}), (1, {7: "no", 8: "9"}), (2, {})],
        "company_id long, answers map<long, string>",
    )
    questions = spark.createDataFrame([(7, "Again?", "text"), (8, "Score", "scale")], "id long, question_text string, question_type string")
    found = {(r.question_id, r.answer): (r.question_text, r.responses, r.pct) for r in sv.question_report(matrix, questions).collect()}
    assert found == {
        (7, "yes"): ("Again?", 2, 50.0), (7, "-"): ("Again?", 1, 25.0), (7, "no"): ("Again?", 1, 25.0),
        (8, "-"): ("Score", 2, 50.0), (8, "9"): ("Score", 1, 25.0), (8, "9.0"): ("Score", 1, 25.0),
    }
