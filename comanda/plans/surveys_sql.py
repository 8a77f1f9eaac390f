"""Reference SQL (DuckDB dialect) for the survey reports."""

_WS = r"[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]"

_ANSWERS = """answers AS (
  SELECT r.id AS response_id, r.restaurant_id, r.receipt_ref, a.pos - 1 AS position, a.ans.id AS id,
         a.ans.question_id AS question_id, a.ans.answer_text AS answer_text
  FROM nps_responses r, LATERAL (SELECT unnest(r.answers) AS ans, generate_subscripts(r.answers, 1) AS pos) a
)"""

SURVEY_INGEST = f"""WITH {_ANSWERS}
SELECT id, response_id, position::INT AS position, question_id, answer_text, restaurant_id, receipt_ref FROM answers"""

_SCORES = f"""{_ANSWERS},
readable AS (
  SELECT a.response_id, a.id,
         regexp_replace(a.answer_text, '^{_WS}+|{_WS}+$', '', 'g') AS t
  FROM answers a JOIN nps_questions q ON q.id = a.question_id AND q.question_type = 'score'
),
firsts AS (
  SELECT response_id, arg_min(try_cast(t AS INTEGER), id) AS score
  FROM readable WHERE regexp_full_match(t, '[+-]?[0-9]+') AND try_cast(t AS INTEGER) IS NOT NULL
  GROUP BY response_id
),
scores AS (
  SELECT r.id, rs.company_id, r.restaurant_id, rs.name AS restaurant_name, r.receipt_ref, r.created_at, f.score,
         CASE WHEN f.score IS NULL THEN NULL WHEN f.score >= 9 THEN 'promoter' WHEN f.score >= 7 THEN 'passive'
              ELSE 'detractor' END AS segment
  FROM nps_responses r LEFT JOIN firsts f ON f.response_id = r.id LEFT JOIN restaurants rs ON rs.id = r.restaurant_id
)"""

RESPONSE_SCORES = f"""WITH {_SCORES}
SELECT id, company_id, restaurant_id, restaurant_name, receipt_ref, created_at, score, segment FROM scores"""


def _nps(num: str, den: str) -> str:
    # 100 * num / den to one decimal, exact halves to even, on integers.
    n = f"(1000 * ({num}))::HUGEINT"
    d = f"({den})::HUGEINT"
    fl = f"(CASE WHEN {n} >= 0 THEN {n} // {d} ELSE -((-{n} + {d} - 1) // {d}) END)"
    rem = f"({n} - {fl} * {d})"
    up = f"(2 * {rem} > {d} OR (2 * {rem} = {d} AND {fl} % 2 <> 0))"
    return f"(({fl} + CASE WHEN {up} THEN 1 ELSE 0 END)::DOUBLE / 10)"


NPS_SUMMARY = f"""WITH {_SCORES},
counts AS (
  SELECT company_id, count(*) AS total, count(*) FILTER (WHERE segment = 'promoter') AS promoters,
         count(*) FILTER (WHERE segment = 'passive') AS passives,
         count(*) FILTER (WHERE segment = 'detractor') AS detractors
  FROM scores GROUP BY company_id
)
SELECT company_id, total, promoters, passives, detractors, 100.0 * promoters / total AS promoter_pct,
       100.0 * passives / total AS passive_pct, 100.0 * detractors / total AS detractor_pct,
       {_nps('promoters - detractors', 'total')} AS nps_score
FROM counts"""

NPS_REPORT = f"""WITH {_SCORES},
scoped AS (SELECT *, 'total' AS scope FROM scores UNION ALL SELECT *, restaurant_id::VARCHAR FROM scores),
counts AS (
  SELECT company_id, scope, count(*) AS total, count(*) FILTER (WHERE segment = 'promoter') AS promoters,
         count(*) FILTER (WHERE segment = 'passive') AS passives,
         count(*) FILTER (WHERE segment = 'detractor') AS detractors
  FROM scoped GROUP BY company_id, scope
)
SELECT company_id, scope, total, promoters, passives, detractors,
       {_nps('promoters - detractors', 'total')} AS nps_score
FROM counts"""
