"""Validate scoring requests and score them with a fitted linear model.

Scoring is a pure per-row projection: request parsing (Spark's VARIANT
JSON parser), rule checks, category coding and the linear score are all
built-in expressions, so a batch or a stream is scored without a shuffle.
The fitted model (27 coefficients) and the category vocabularies are tiny
fixed tables; they are read to the driver after a size check and enter
the plan as literals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnlens.operators.features import MODEL_FEATURES

INF = float("inf")

# Request fields: (name, kind, lower bound, upper bound), bounds inclusive.
REQUEST_FIELDS: list[tuple[str, str, float, float]] = [
    ("day_of_week", "int", 0, 6),
    ("day_of_month", "int", 1, 31),
    ("month", "int", 1, 12),
    ("is_weekend", "int", 0, 1),
    ("is_month_start", "int", 0, 1),
    ("is_month_end", "int", 0, 1),
    ("is_metro", "int", 0, 1),
    ("pin_rto_rate", "double", 0, 1),
    ("state_rto_rate", "double", 0, 1),
    ("pin_order_count", "int", 0, INF),
    ("state_order_count", "int", 0, INF),
    ("quantity", "int", 1, INF),
    ("list_price", "double", 0, INF),
    ("final_price", "double", 0, INF),
    ("shipping_charges_total", "double", 0, INF),
    ("price_per_unit", "double", 0, INF),
    ("discount_amount", "double", 0, INF),
    ("discount_pct", "double", 0, 100),
    ("shipping_to_price_ratio", "double", 0, INF),
    ("has_valid_pincode", "int", 0, 1),
    ("has_state", "int", 0, 1),
    ("address_quality_score", "double", 0, 1),
    ("product_rto_rate", "double", 0, 1),
    ("product_order_count", "int", 0, INF),
    ("product_length", "int", 0, INF),
    ("price_category", "string", None, None),
    ("state_clean", "string", None, None),
]

CATEGORICAL = {"price_category": "price_category_encoded", "state_clean": "state_clean_encoded"}

# Relaxed rules for scoring historical rows: discounts may be negative there.
RELAXED_BOUNDS = {"discount_amount": (-INF, INF)}

_NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")

SCORE_COLUMNS = ["rto_probability", "rto_prediction", "risk_level", "confidence"]

# Risk bands: below 0.3 Low, below 0.6 Medium, else High.
RISK_LOW, RISK_HIGH = 0.3, 0.6
DECISION_THRESHOLD = 0.5
MAX_LOOKUP_ROWS = 100_000
_NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _rule(cond: Column, text: str) -> Column:
    return F.when(cond, F.lit(text))


def parse_request_body(df: DataFrame, body: str = "body") -> DataFrame:
    """Parse each body once; add ``_req`` (VARIANT, NULL when malformed) and ``_malformed``.

    The parser stops after the first JSON value.  Inside an outer object,
    anything but exactly one value in the body breaks that object or adds keys.
    """
    outer = F.try_parse_json(F.concat(F.lit('{"request":'), F.col(body), F.lit(',"end":1}')))
    alone = F.size(F.try_variant_get(F.col("_outer"), "$", "map<string,variant>")) == 2
    out = df.withColumn("_outer", outer).withColumn(
        "_req", F.when(alone, F.try_variant_get(F.col("_outer"), "$.request", "variant"))).drop("_outer")
    is_obj = F.coalesce(F.schema_of_variant(F.col("_req")).startswith("OBJECT"), F.lit(False))
    return out.withColumn("_malformed", ~is_obj)


def joined_errors(parts: list[Column]) -> Column:
    """'; '-joined, sorted error text from per-field error columns (NULL = no error)."""
    return F.concat_ws("; ", F.sort_array(F.array(*parts)))


def request_fields(df: DataFrame) -> DataFrame:
    """Typed field values and the error text of each parsed request.

    Adds every field (double, or string for categories) and ``_err``: the
    failed rules sorted and joined by '; ' ('' when valid).  The work is
    staged (extract, type, value, rule) so each field is extracted once per
    row, and every expression stays inside whole-stage code generation.
    """
    keep = [c for c in df.columns if c != "_req"]
    a = df.select(*keep, *[F.try_variant_get(F.col("_req"), f"$.{n}", "variant").alias(f"_r_{n}")
                           for n, _, _, _ in REQUEST_FIELDS])
    b_cols = []
    for n, kind, _, _ in REQUEST_FIELDS:
        r = F.col(f"_r_{n}")
        b_cols += [F.schema_of_variant(r).alias(f"_t_{n}"),
                   (r.isNull() | F.is_variant_null(r)).alias(f"_m_{n}"),
                   F.try_variant_get(r, "$", "string" if kind == "string" else "double").alias(f"_x_{n}")]
        if kind != "string":
            is_text = F.schema_of_variant(r) == "STRING"
            b_cols.append(F.when(is_text, F.try_variant_get(r, "$", "string").rlike(_NUMBER_TEXT)).alias(f"_n_{n}"))
    b = a.select(*keep, *b_cols)
    c_cols = []
    for n, kind, _, _ in REQUEST_FIELDS:
        t, x = F.col(f"_t_{n}"), F.col(f"_x_{n}")
        if kind == "string":
            ok = t == "STRING"
        else:
            ok = t.isin(*_NUMERIC_VARIANT_TYPES) | t.startswith("DECIMAL") | ((t == "STRING") & F.col(f"_n_{n}"))
            if kind == "int":
                ok = ok & (x % 1 == 0)
        c_cols += [F.when(ok, x).alias(n), F.col(f"_m_{n}")]
    c = b.select(*keep, *c_cols)
    e_cols = []
    for n, kind, lo, hi in REQUEST_FIELDS:
        v, m = F.col(n), F.col(f"_m_{n}")
        rule = F.when(m, F.lit(f"missing:{n}")).when(v.isNull(), F.lit(f"type:{n}"))
        if kind != "string":
            rule = rule.when((v < F.lit(lo)) | (v > F.lit(hi)), F.lit(f"range:{n}"))
        e_cols.append(rule.alias(f"_e_{n}"))
    e = c.select(*keep, *[F.col(n) for n, _, _, _ in REQUEST_FIELDS], *e_cols)
    err = F.when(F.col("_malformed"), F.lit("malformed")).otherwise(
        joined_errors([F.col(f"_e_{n}") for n, _, _, _ in REQUEST_FIELDS]))
    return e.select(*keep, *[F.col(n) for n, _, _, _ in REQUEST_FIELDS], err.alias("_err"))


def error_array(text: Column) -> Column:
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, "; "))


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per request: the failed rules, sorted, and whether it is valid."""
    parsed = request_fields(parse_request_body(requests))
    return parsed.select("request_id", error_array(F.col("_err")).alias("errors"), (F.col("_err") == "").alias("valid"))


def feature_rule_errors(relaxed: Mapping[str, tuple[float, float]] = RELAXED_BOUNDS) -> list[Column]:
    """Per-field rule checks for rows whose features are typed columns (NULL means missing)."""
    errors = []
    for name, kind, lo, hi in REQUEST_FIELDS:
        c = F.col(name)
        rule = F.when(c.isNull(), F.lit(f"missing:{name}"))
        if kind != "string":
            lo, hi = relaxed.get(name, (lo, hi))
            rule = rule.when((c < F.lit(lo)) | (c > F.lit(hi)), F.lit(f"range:{name}"))
        errors.append(rule)
    return errors


@dataclass(frozen=True)
class LinearModel:
    """A fitted, standardised logistic model: score = b + sum coef * (x - center) / scale.

    A feature that was not centred or scaled, or that never varied, has a
    missing center, or a missing or zero scale: these count as 0 and 1.
    """

    features: tuple[str, ...]
    centers: tuple[float | None, ...]
    scales: tuple[float | None, ...]
    coefficients: tuple[float, ...]
    intercept: float

    def logit(self, values: Mapping[str, Column]) -> Column:
        z = F.lit(float(self.intercept))
        for f, c, s, w in zip(self.features, self.centers, self.scales, self.coefficients):
            z = z + F.lit(float(w)) * (values[f].cast("double") - F.lit(float(c or 0.0))) / F.lit(float(s or 1.0))
        return z


def linear_model_from_params(params: DataFrame) -> LinearModel:
    """Read a (feature, position, center, scale, coefficient) table; 'intercept' has no position.

    Only the rows of the model's features are read.
    """
    rows = params.where(F.col("feature").isin(*MODEL_FEATURES, "intercept")).distinct().collect()
    feats = sorted((r for r in rows if r["feature"] != "intercept"), key=lambda r: r["position"])
    intercept = [r["coefficient"] for r in rows if r["feature"] == "intercept"]
    return LinearModel(
        features=tuple(r["feature"] for r in feats),
        centers=tuple(r["center"] for r in feats),
        scales=tuple(r["scale"] for r in feats),
        coefficients=tuple(r["coefficient"] for r in feats),
        intercept=intercept[0] if intercept else 0.0,
    )


def vocabularies_from_codes(codes: DataFrame, limit: int = MAX_LOOKUP_ROWS) -> dict[str, dict[str, int]] | DataFrame:
    """column_name -> {category: code} from a (column_name, category, code) table.

    A vocabulary larger than ``limit`` entries is returned as the table
    itself; scoring then codes categories with a join instead of a literal map.
    """
    table = codes.select("column_name", "category", "code").distinct()
    rows = table.limit(limit + 1).collect()
    if len(rows) > limit:
        return table
    out: dict[str, dict[str, int]] = {}
    for r in rows:
        out.setdefault(r["column_name"], {})[r["category"]] = int(r["code"])
    return out


def with_codes(df: DataFrame, vocab) -> DataFrame:
    """Add ``<category>_encoded`` columns from a literal vocabulary or, when large, by left joins."""
    if isinstance(vocab, DataFrame):
        out = df
        for cat, enc in CATEGORICAL.items():
            lookup = vocab.where(F.col("column_name") == cat).select(
                F.col("category").alias(f"_k_{cat}"), F.col("code").alias(enc))
            out = out.join(lookup, F.col(cat) == F.col(f"_k_{cat}"), "left").drop(f"_k_{cat}")
        return out
    return df.withColumns({enc: code_of(F.col(cat), vocab.get(cat, {})) for cat, enc in CATEGORICAL.items()})


def code_of(value: Column, vocabulary: Mapping[str, int]) -> Column:
    """The category's code from a literal map; NULL when unseen."""
    if not vocabulary:
        return F.lit(None).cast("int")
    pairs = []
    for k, v in sorted(vocabulary.items()):
        pairs += [F.lit(k), F.lit(int(v))]
    return F.try_element_at(F.create_map(*pairs), value)


def risk_columns(p: Column) -> dict[str, Column]:
    return {
        "rto_prediction": F.when(p.isNull(), F.lit(None)).when(p > DECISION_THRESHOLD, 1).otherwise(0).cast("int"),
        "risk_level": F.when(p < RISK_LOW, "Low").when(p < RISK_HIGH, "Medium").when(p >= RISK_HIGH, "High"),
        "confidence": F.abs(p - F.lit(0.5)) * F.lit(2.0),
    }


def score_columns(df: DataFrame, model: LinearModel, vocab: Mapping[str, Mapping[str, int]],
                  errors: list[Column], keep: Sequence[str]) -> DataFrame:
    """Code categories, add unseen-category errors, and score the valid rows.

    ``errors`` are per-row error texts (NULL or '' = none).  Returns ``keep``
    plus rto_probability, rto_prediction, risk_level, confidence and error
    (NULL when valid; else the sorted errors joined by '; ').
    """
    coded = with_codes(df.select(*keep, *MODEL_FEATURES[:-2], *CATEGORICAL,
                                 *[e.alias(f"_e{i}") for i, e in enumerate(errors)]), vocab)
    unseen = [F.when(F.col(cat).isNotNull() & F.col(enc).isNull(), F.lit(f"unseen:{cat}")) for cat, enc in CATEGORICAL.items()]
    parts = [F.when(F.col(f"_e{i}") != "", F.col(f"_e{i}")) for i in range(len(errors))] + unseen
    checked = coded.select(*keep, *MODEL_FEATURES, joined_errors(parts).alias("_err"))
    ok = F.col("_err") == ""
    values = {f: F.col(f) for f in MODEL_FEATURES}
    p = F.when(ok, F.lit(1.0) / (F.lit(1.0) + F.exp(-model.logit(values))))
    scored = checked.select(*keep, "_err", p.alias("rto_probability"))
    risk = risk_columns(F.col("rto_probability"))
    return scored.select(*keep, "rto_probability", *[risk[c].alias(c) for c in SCORE_COLUMNS[1:]],
                         F.when(~ok, F.col("_err")).alias("error"))


def batch_score(requests: DataFrame, model: LinearModel, vocab: Mapping[str, Mapping[str, int]]) -> DataFrame:
    """One output row per request (repeats included), with per-row errors instead of failures."""
    parsed = request_fields(parse_request_body(requests.select("request_id", "received_at", "body")))
    scored = score_columns(parsed, model, vocab, [F.col("_err")], ["request_id", "received_at"])
    return scored.select("request_id", "received_at", *SCORE_COLUMNS, "error")


def score_features(features: DataFrame, model: LinearModel, vocab: Mapping[str, Mapping[str, int]],
                   relaxed: Mapping[str, tuple[float, float]] = RELAXED_BOUNDS) -> DataFrame:
    """Score feature-table rows under the relaxed rules (missing categories become 'nan')."""
    df = features.withColumns({c: F.coalesce(F.col(c), F.lit("nan")) for c in CATEGORICAL})
    df = df.select("sub_order_no", "is_rto", *[F.col(n) for n, _, _, _ in REQUEST_FIELDS])
    scored = score_columns(df, model, vocab, feature_rule_errors(relaxed), ["sub_order_no", "is_rto"])
    return scored.select("sub_order_no", "is_rto", *SCORE_COLUMNS, "error")


def valid_scores(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("error").isNull()).select("request_id", "rto_probability", "rto_prediction")


def risk_bands(scores: DataFrame) -> DataFrame:
    out = scores.withColumns(risk_columns(F.col("rto_probability")))
    return out.select("request_id", "rto_probability", "risk_level", "confidence", "rto_prediction")
