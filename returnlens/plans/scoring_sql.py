"""Reference SQL (DuckDB dialect) stating what the scoring jobs return."""

from returnlens.operators.scoring import REQUEST_FIELDS
from returnlens.plans.orders_sql import FEATURES


def _field_error(name: str, kind: str, lo, hi) -> str:
    jt = f"json_type(body, '$.{name}')"
    x = f"TRY_CAST(json_extract_string(body, '$.{name}') AS DOUBLE)"
    missing = f"WHEN {jt} IS NULL OR {jt} = 'NULL' THEN 'missing:{name}'"
    if kind == "string":
        return f"CASE {missing} WHEN {jt} <> 'VARCHAR' THEN 'type:{name}' END"
    ok = f"({jt} IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR ({jt} = 'VARCHAR' AND {x} IS NOT NULL))"
    if kind == "int":
        ok = f"({ok} AND {x} = floor({x}))"
    rng = []
    if lo is not None and lo != float("-inf"):
        rng.append(f"{x} < {float(lo)!r}")
    if hi is not None and hi != float("inf"):
        rng.append(f"{x} > {float(hi)!r}")
    rng_sql = f" WHEN {' OR '.join(rng)} THEN 'range:{name}'" if rng else ""
    return f"CASE {missing} WHEN NOT {ok} THEN 'type:{name}'{rng_sql} END"


_MALFORMED = "(body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT')"

CHECKED = f"""
checked AS (
  SELECT request_id, received_at, body,
         CASE WHEN {_MALFORMED} THEN ['malformed']
              ELSE list_sort(list_filter([{', '.join(_field_error(*f) for f in REQUEST_FIELDS)}], lambda e: e IS NOT NULL))
         END AS errors
  FROM score_requests)"""

VALIDATE_REQUESTS_SQL = "WITH" + CHECKED + """
SELECT request_id, errors, len(errors) = 0 AS valid FROM checked"""


def _value(name: str, kind: str) -> str:
    if kind == "string":
        return f"CASE WHEN NOT list_contains(errors, 'malformed') THEN json_extract_string(body, '$.{name}') END"
    return f"CASE WHEN NOT list_contains(errors, 'malformed') THEN TRY_CAST(json_extract_string(body, '$.{name}') AS DOUBLE) END"


_LOGIT = " + ".join(
    ["(SELECT coefficient FROM model_params WHERE feature = 'intercept')"]
    + [f"(SELECT coefficient FROM model_params WHERE feature = '{n}') * ({n} - "
       f"(SELECT coalesce(center, 0) FROM model_params WHERE feature = '{n}')) / (SELECT coalesce(nullif(scale, 0), 1) FROM model_params WHERE feature = '{n}')"
       for n in [f[0] for f in REQUEST_FIELDS if f[1] != "string"]]
    + [f"(SELECT coefficient FROM model_params WHERE feature = '{n}_encoded') * ({n}_encoded - "
       f"(SELECT coalesce(center, 0) FROM model_params WHERE feature = '{n}_encoded')) / (SELECT coalesce(nullif(scale, 0), 1) FROM model_params WHERE feature = '{n}_encoded')"
       for n in ("price_category", "state_clean")]
)

SCORED = CHECKED + f""",
valued AS (
  SELECT request_id, received_at, errors, {', '.join(f'{_value(n, k)} AS {n}' for n, k, _, _ in REQUEST_FIELDS)}
  FROM checked),
coded AS (
  SELECT v.*, pc.code AS price_category_encoded, sc.code AS state_clean_encoded
  FROM valued v
  LEFT JOIN category_codes pc ON pc.column_name = 'price_category' AND pc.category = v.price_category
  LEFT JOIN category_codes sc ON sc.column_name = 'state_clean' AND sc.category = v.state_clean),
all_errors AS (
  SELECT *, list_sort(list_filter(errors || [
           CASE WHEN price_category_encoded IS NULL AND price_category IS NOT NULL
                AND NOT list_contains(errors, 'malformed') AND NOT list_contains(errors, 'missing:price_category')
                AND NOT list_contains(errors, 'type:price_category') THEN 'unseen:price_category' END,
           CASE WHEN state_clean_encoded IS NULL AND state_clean IS NOT NULL
                AND NOT list_contains(errors, 'malformed') AND NOT list_contains(errors, 'missing:state_clean')
                AND NOT list_contains(errors, 'type:state_clean') THEN 'unseen:state_clean' END],
           lambda e: e IS NOT NULL)) AS errs
  FROM coded),
scored AS (
  SELECT request_id, received_at, errs,
         CASE WHEN len(errs) = 0 THEN 1.0 / (1.0 + exp(-({_LOGIT}))) END AS p
  FROM all_errors)"""

BATCH_SCORING_SQL = "WITH" + SCORED + """
SELECT request_id, received_at, p AS rto_probability,
       CAST(CASE WHEN p IS NULL THEN NULL WHEN p > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS rto_prediction,
       CASE WHEN p < 0.3 THEN 'Low' WHEN p < 0.6 THEN 'Medium' WHEN p >= 0.6 THEN 'High' END AS risk_level,
       abs(p - 0.5) * 2.0 AS confidence,
       CASE WHEN len(errs) > 0 THEN array_to_string(errs, '; ') END AS error
FROM scored"""

SCORE_ORDERS_SQL = "WITH" + SCORED + """
SELECT request_id, p AS rto_probability, CAST(CASE WHEN p > 0.5 THEN 1 WHEN p <= 0.5 THEN 0 END AS INTEGER) AS rto_prediction
FROM scored WHERE len(errs) = 0"""

RISK_BANDS_SQL = "WITH" + SCORED + """
SELECT request_id, p AS rto_probability,
       CASE WHEN p < 0.3 THEN 'Low' WHEN p < 0.6 THEN 'Medium' WHEN p >= 0.6 THEN 'High' END AS risk_level,
       abs(p - 0.5) * 2.0 AS confidence, CAST(CASE WHEN p > 0.5 THEN 1 WHEN p <= 0.5 THEN 0 END AS INTEGER) AS rto_prediction
FROM scored WHERE len(errs) = 0"""

_NUMBERS = [n for n, kind, _, _ in REQUEST_FIELDS if kind != "string"]
_CATEGORIES = [n for n, kind, _, _ in REQUEST_FIELDS if kind == "string"]


def _unpivoted(names: list[str], kind: str) -> str:
    """Every input of both sides as a row of its own."""
    each = "unnest([" + ", ".join(f"'{n}'" for n in names) + "]) AS feature, unnest([{}]) AS value".format(
        ", ".join(f"CAST({n} AS {kind})" for n in names))
    return f"SELECT {each}, 1 AS h, 0 AS r FROM features UNION ALL SELECT {each}, 0, 1 FROM requests"


FEATURE_DRIFT_REPORT_SQL = "WITH" + FEATURES + "," + CHECKED + f""",
requests AS (SELECT {', '.join(f'{_value(n, k)} AS {n}' for n, k, _, _ in REQUEST_FIELDS)} FROM checked WHERE len(errors) = 0),
numbers AS (SELECT * FROM ({_unpivoted(_NUMBERS, 'DOUBLE')}) WHERE value IS NOT NULL),
upto AS (
  SELECT feature, sum(h) OVER (PARTITION BY feature ORDER BY value) / nullif(sum(h) OVER (PARTITION BY feature), 0) AS hs,
         sum(r) OVER (PARTITION BY feature ORDER BY value) / nullif(sum(r) OVER (PARTITION BY feature), 0) AS rs
  FROM numbers),
kinds AS (
  SELECT feature, coalesce(value, 'nan') AS value, sum(h) AS h, sum(r) AS r FROM ({_unpivoted(_CATEGORIES, 'VARCHAR')}) GROUP BY ALL),
totals AS (SELECT feature, sum(h) AS hn, sum(r) AS rn FROM kinds GROUP BY feature)
SELECT feature, CAST(sum(h) AS BIGINT) AS n_history, CAST(sum(r) AS BIGINT) AS n_requests, avg(value) FILTER (WHERE h = 1) AS history_mean,
       avg(value) FILTER (WHERE r = 1) AS request_mean, (SELECT max(abs(hs - rs)) FROM upto u WHERE u.feature = n.feature) AS drift
FROM numbers n GROUP BY feature
UNION ALL
SELECT feature, CAST(any_value(hn) AS BIGINT), CAST(any_value(rn) AS BIGINT), NULL, NULL, sum(abs(h / nullif(hn, 0) - r / nullif(rn, 0))) / 2
FROM kinds JOIN totals USING (feature) GROUP BY feature"""
