"""Reference SQL (DuckDB dialect) stating what the order-side jobs return.

Each constant is a complete query over the raw tables registered as views
under their own names.  The test suite runs them with DuckDB and compares
the results with the Spark jobs.
"""

JOINED = """
joined AS (
  SELECT o.reason_for_credit_entry, o.sub_order_no, o.order_date, o.customer_state, o.product_name,
         o.sku, o.size, o.quantity, o.supplier_listed_price, o.supplier_discounted_price,
         f.order_status, f.pin, f.state AS delivery_state, f.gst_amount, f.list_price,
         f.shipping_charges_total, f.price AS final_price, f.order_date AS forward_order_date
  FROM order_exports o JOIN forward_reports f ON o.sub_order_no = f.sub_order_num
  WHERE f.order_status IS NOT NULL)"""

LABELLED = JOINED + """,
labelled AS (
  SELECT * FROM (
    SELECT *, CAST(CASE WHEN lower(order_status) IN ('return', 'rto', 'cancelled') THEN 1
                        WHEN lower(order_status) IN ('delivered', 'shipped') THEN 0 END AS INTEGER) AS is_rto
    FROM joined) WHERE is_rto IS NOT NULL)"""

# Letter-run title case of the stripped, lower-cased state, character by character.
_STRIP = r"regexp_replace({c}, '^[\t\n\x0B\f\r\x1c-\x1f\x{{85}}\pZ]+|[\t\n\x0B\f\r\x1c-\x1f\x{{85}}\pZ]+$', '', 'g')"
_TITLE = (
    "CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(lower({c})) + 1), "
    "lambda i: CASE WHEN regexp_full_match(substring(lower({c}), i, 1), '\\pL') AND "
    "(i = 1 OR NOT regexp_full_match(substring(lower({c}), i - 1, 1), '\\pL')) "
    "THEN upper(substring(lower({c}), i, 1)) ELSE substring(lower({c}), i, 1) END), '') END"
)


def clean_state_sql(c: str) -> str:
    return _TITLE.format(c=_STRIP.format(c=c))


PARSE_DAY = ("CASE WHEN length({c}) = 10 AND regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
             "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")
PIN_NORM = "CASE WHEN length({c}) < 6 THEN lpad({c}, 6, '0') ELSE {c} END"

FEATURES = LABELLED + f""",
f1 AS (
  SELECT *, {PARSE_DAY.format(c='order_date')} AS order_day,
         {PIN_NORM.format(c='pin')} AS pin_norm,
         {clean_state_sql('delivery_state')} AS state_clean
  FROM labelled),
f2 AS (
  SELECT *, CAST(isodow(order_day) - 1 AS INTEGER) AS day_of_week, CAST(day(order_day) AS INTEGER) AS day_of_month,
         CAST(month(order_day) AS INTEGER) AS month,
         CASE WHEN isodow(order_day) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
         CASE WHEN day(order_day) <= 5 THEN 1 ELSE 0 END AS is_month_start,
         CASE WHEN day(order_day) >= 25 THEN 1 ELSE 0 END AS is_month_end,
         substring(pin_norm, 1, 3) AS pin_prefix,
         CASE WHEN substring(pin_norm, 1, 3) IN ('110', '400', '500', '560', '600', '700') THEN 1 ELSE 0 END AS is_metro,
         CASE WHEN pin_norm IS NOT NULL THEN avg(CAST(is_rto AS DOUBLE)) OVER (PARTITION BY pin_norm) END AS pin_rto_rate,
         CASE WHEN pin_norm IS NOT NULL THEN count(*) OVER (PARTITION BY pin_norm) END AS pin_order_count,
         CASE WHEN state_clean IS NOT NULL THEN avg(CAST(is_rto AS DOUBLE)) OVER (PARTITION BY state_clean) END AS state_rto_rate,
         CASE WHEN state_clean IS NOT NULL THEN count(*) OVER (PARTITION BY state_clean) END AS state_order_count,
         final_price / CASE WHEN quantity = 0 THEN 1 ELSE quantity END AS price_per_unit,
         list_price - final_price AS discount_amount,
         (list_price - final_price) / CASE WHEN list_price = 0 THEN 1 ELSE list_price END * CAST(100 AS DOUBLE) AS raw_pct,
         shipping_charges_total / CASE WHEN final_price = 0 THEN 1 ELSE final_price END AS shipping_to_price_ratio,
         CASE WHEN final_price <= 0 THEN NULL WHEN final_price <= 200 THEN 'low' WHEN final_price <= 500 THEN 'medium'
              WHEN final_price <= 1000 THEN 'high' WHEN final_price > 1000 THEN 'premium' END AS price_category,
         CASE WHEN regexp_full_match(pin_norm, '[0-9]{{6}}') THEN 1 ELSE 0 END AS has_valid_pincode,
         CASE WHEN delivery_state IS NOT NULL THEN 1 ELSE 0 END AS has_state,
         CASE WHEN product_name IS NOT NULL THEN avg(CAST(is_rto AS DOUBLE)) OVER (PARTITION BY product_name) END AS product_rto_rate,
         CASE WHEN product_name IS NOT NULL THEN count(*) OVER (PARTITION BY product_name) END AS product_order_count,
         CAST(length(product_name) AS INTEGER) AS product_length
  FROM f1),
features AS (
  SELECT reason_for_credit_entry, sub_order_no, order_date, customer_state, product_name, sku, size, quantity,
         supplier_listed_price, supplier_discounted_price, order_status, pin, delivery_state, gst_amount, list_price,
         shipping_charges_total, final_price, forward_order_date, is_rto,
         order_day, day_of_week, day_of_month, month, is_weekend, is_month_start, is_month_end, pin_norm, pin_prefix,
         is_metro, state_clean, pin_rto_rate, pin_order_count, state_rto_rate, state_order_count, price_per_unit,
         discount_amount,
         CASE WHEN raw_pct IS NULL THEN NULL WHEN raw_pct < 0 THEN 0.0 WHEN raw_pct > 100 THEN 100.0 ELSE raw_pct END AS discount_pct,
         shipping_to_price_ratio, price_category, has_valid_pincode, has_state,
         CAST(0.6 AS DOUBLE) * has_valid_pincode + CAST(0.4 AS DOUBLE) * has_state AS address_quality_score,
         product_rto_rate, product_order_count, product_length
  FROM f2)"""

ORDER_OUTCOME_JOIN_SQL = "WITH" + JOINED + "\nSELECT * FROM joined"

BUILD_LABELLED_ORDERS_SQL = "WITH" + LABELLED + "\nSELECT * FROM labelled"

BUILD_FEATURE_TABLE_SQL = "WITH" + FEATURES + "\nSELECT * FROM features"

STATE_RETURN_REPORT_SQL = "WITH" + LABELLED + """
SELECT delivery_state, count(*) AS orders, CAST(sum(is_rto) AS BIGINT) AS returns,
       round_even(CAST(100 AS DOUBLE) * sum(is_rto) / count(*) * 100, 0) / 100 AS return_pct
FROM labelled WHERE delivery_state IS NOT NULL
GROUP BY delivery_state ORDER BY return_pct DESC, delivery_state"""

LABEL_AUDIT_SQL = "WITH" + JOINED + """,
lab AS (SELECT CASE WHEN lower(order_status) IN ('return', 'rto', 'cancelled') THEN 1
                    WHEN lower(order_status) IN ('delivered', 'shipped') THEN 0 END AS y FROM joined),
c AS (SELECT count(*) AS total, count(*) FILTER (WHERE y = 1) AS positives, count(*) FILTER (WHERE y = 0) AS negatives FROM lab)
SELECT total, positives, negatives, total - positives - negatives AS unknowns,
       CASE WHEN positives + negatives > 0 THEN CAST(positives AS DOUBLE) / (positives + negatives) END AS positive_share,
       CASE WHEN total > 0 THEN CAST(negatives AS DOUBLE) / total END AS negative_share
FROM c"""

FILTER_STATES_SQL = "WITH" + LABELLED + """
SELECT * FROM labelled WHERE delivery_state IN ('Karnataka', 'Delhi', 'Maharashtra')"""

PARSE_ORDER_DATE_SQL = f"""
SELECT sub_order_no, order_date, {PARSE_DAY.format(c='order_date')} AS order_day FROM order_exports"""

CALENDAR_FEATURES_SQL = f"""
WITH d AS (SELECT sub_order_no, {PARSE_DAY.format(c='order_date')} AS order_day FROM order_exports)
SELECT sub_order_no, order_day, CAST(isodow(order_day) - 1 AS INTEGER) AS day_of_week,
       CAST(day(order_day) AS INTEGER) AS day_of_month, CAST(month(order_day) AS INTEGER) AS month,
       CASE WHEN isodow(order_day) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN day(order_day) <= 5 THEN 1 ELSE 0 END AS is_month_start,
       CASE WHEN day(order_day) >= 25 THEN 1 ELSE 0 END AS is_month_end
FROM d"""

NORMALIZE_PIN_SQL = f"""
SELECT sub_order_num, pin, {PIN_NORM.format(c='pin')} AS pin_norm, substring({PIN_NORM.format(c='pin')}, 1, 3) AS pin_prefix
FROM forward_reports"""

METRO_FLAG_SQL = f"""
SELECT sub_order_num, pin,
       CASE WHEN substring({PIN_NORM.format(c='pin')}, 1, 3) IN ('110', '400', '500', '560', '600', '700') THEN 1 ELSE 0 END AS is_metro
FROM forward_reports"""

CLEAN_STATE_SQL = f"SELECT sub_order_num, state, {clean_state_sql('state')} AS state_clean FROM forward_reports"

ADDRESS_QUALITY_SQL = f"""
WITH p AS (SELECT sub_order_num, state, {PIN_NORM.format(c='pin')} AS pin_norm FROM forward_reports),
q AS (SELECT sub_order_num, CASE WHEN regexp_full_match(pin_norm, '[0-9]{{6}}') THEN 1 ELSE 0 END AS has_valid_pincode,
             CASE WHEN state IS NOT NULL THEN 1 ELSE 0 END AS has_state FROM p)
SELECT sub_order_num, has_valid_pincode, has_state,
       CAST(0.6 AS DOUBLE) * has_valid_pincode + CAST(0.4 AS DOUBLE) * has_state AS address_quality_score
FROM q"""

PIN_RATE_SQL = "WITH" + FEATURES + "\nSELECT sub_order_no, pin_norm, is_rto, pin_rto_rate, pin_order_count FROM features"
STATE_RATE_SQL = "WITH" + FEATURES + "\nSELECT sub_order_no, state_clean, is_rto, state_rto_rate, state_order_count FROM features"
PRODUCT_RATE_SQL = "WITH" + FEATURES + "\nSELECT sub_order_no, product_name, is_rto, product_rto_rate, product_order_count FROM features"
PRICE_FEATURES_SQL = "WITH" + FEATURES + ("\nSELECT sub_order_no, price_per_unit, discount_amount, discount_pct, "
                                          "shipping_to_price_ratio FROM features")
PRICE_BAND_SQL = "WITH" + FEATURES + "\nSELECT sub_order_no, final_price, price_category FROM features"
PRODUCT_LENGTH_SQL = "WITH" + FEATURES + "\nSELECT sub_order_no, product_name, product_length FROM features"

STATUS_COUNTS_SQL = "SELECT order_status, count(*) AS n FROM forward_reports GROUP BY order_status"

CLASS_BALANCE_SQL = "WITH" + LABELLED + """,
c AS (SELECT is_rto, count(*) AS n FROM labelled GROUP BY is_rto),
t AS (SELECT sum(n) AS total, sum(n) FILTER (WHERE is_rto = 0) AS n0, sum(n) FILTER (WHERE is_rto = 1) AS n1 FROM c)
SELECT c.is_rto, c.n, CAST(c.n AS DOUBLE) / t.total AS share,
       CASE WHEN t.n1 > 0 THEN CAST(coalesce(t.n0, 0) AS DOUBLE) / t.n1 END AS imbalance_ratio
FROM c, t ORDER BY c.is_rto"""

RATE_BY_WEEKDAY_SQL = "WITH" + FEATURES + """
SELECT day_of_week, ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][day_of_week + 1] AS day_name,
       count(*) AS orders, CAST(sum(is_rto) AS BIGINT) AS returns, CAST(sum(is_rto) AS DOUBLE) / count(*) AS return_rate
FROM features WHERE day_of_week IS NOT NULL GROUP BY day_of_week ORDER BY day_of_week"""

RATE_BY_METRO_SQL = "WITH" + FEATURES + """
SELECT is_metro, count(*) AS orders, CAST(sum(is_rto) AS BIGINT) AS returns, CAST(sum(is_rto) AS DOUBLE) / count(*) AS return_rate
FROM features GROUP BY is_metro ORDER BY is_metro"""

WEEKEND_RISK_SQL = "WITH" + FEATURES + """
SELECT count(*) FILTER (WHERE is_weekend = 1) AS weekend_orders,
       avg(CAST(is_rto AS DOUBLE)) FILTER (WHERE is_weekend = 1) AS weekend_rate,
       count(*) FILTER (WHERE is_weekend = 0) AS weekday_orders,
       avg(CAST(is_rto AS DOUBLE)) FILTER (WHERE is_weekend = 0) AS weekday_rate
FROM features"""

KPI_SUMMARY_SQL = "WITH" + LABELLED + """
SELECT count(*) AS orders, avg(CAST(is_rto AS DOUBLE)) * CAST(100 AS DOUBLE) AS return_pct, avg(final_price) AS avg_order_value
FROM labelled"""

PRICE_BY_OUTCOME_SQL = "WITH" + LABELLED + """
SELECT is_rto, avg(list_price) AS avg_list_price, avg(final_price) AS avg_final_price, avg(shipping_charges_total) AS avg_shipping
FROM labelled GROUP BY is_rto ORDER BY is_rto"""

BOX_STATS_SQL = "WITH" + LABELLED + """,
m AS (SELECT is_rto, 'final_price' AS measure, final_price AS v FROM labelled WHERE final_price IS NOT NULL
      UNION ALL SELECT is_rto, 'shipping_charges_total', shipping_charges_total FROM labelled WHERE shipping_charges_total IS NOT NULL),
q AS (SELECT is_rto, measure, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM m GROUP BY is_rto, measure),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.is_rto, f.measure, f.n, f.q1, f.median, f.q3, f.iqr,
       min(m.v) FILTER (WHERE m.v >= f.lf) AS lower_whisker, max(m.v) FILTER (WHERE m.v <= f.uf) AS upper_whisker,
       count(*) FILTER (WHERE m.v < f.lf OR m.v > f.uf) AS n_outliers
FROM f JOIN m ON f.is_rto = m.is_rto AND f.measure = m.measure
GROUP BY f.is_rto, f.measure, f.n, f.q1, f.median, f.q3, f.iqr"""

DUPLICATE_KEYS_SQL = """
SELECT 'order_exports' AS table_name, 'sub_order_no' AS key_column, CAST(count(*) - count(DISTINCT sub_order_no)
       - CASE WHEN count(*) FILTER (WHERE sub_order_no IS NULL) > 0 THEN 1 ELSE 0 END AS BIGINT) AS duplicate_rows
FROM order_exports
UNION ALL
SELECT 'forward_reports', 'sub_order_num', CAST(count(*) - count(DISTINCT sub_order_num)
       - CASE WHEN count(*) FILTER (WHERE sub_order_num IS NULL) > 0 THEN 1 ELSE 0 END AS BIGINT)
FROM forward_reports"""

DISTINCT_COUNTS_SQL = "WITH" + LABELLED + """
SELECT count(DISTINCT delivery_state) AS n_states, count(DISTINCT pin) AS n_pins FROM labelled"""

DISTINCT_STATES_SQL = "WITH" + LABELLED + """,
s AS (SELECT delivery_state, min(sub_order_no) AS first_key FROM labelled WHERE delivery_state IS NOT NULL GROUP BY delivery_state)
SELECT delivery_state, first_key, row_number() OVER (ORDER BY first_key, delivery_state) <= 5 AS is_default
FROM s ORDER BY first_key, delivery_state"""

TOP_PRODUCTS_SQL = "WITH" + LABELLED + """,
p AS (SELECT product_name, count(*) AS orders, round_even(avg(CAST(is_rto AS DOUBLE)) * 100 * 100, 0) / 100 AS return_pct
      FROM labelled GROUP BY product_name)
SELECT CAST(row_number() OVER (ORDER BY return_pct DESC, product_name) AS INTEGER) AS rank, product_name, orders, return_pct
FROM p ORDER BY return_pct DESC, product_name LIMIT 10"""

TOP_PRODUCTS_MIN_ORDERS_SQL = "WITH" + LABELLED + """,
p AS (SELECT product_name, count(*) AS orders, avg(CAST(is_rto AS DOUBLE)) AS return_rate
      FROM labelled GROUP BY product_name HAVING count(*) >= 2)
SELECT CAST(row_number() OVER (ORDER BY return_rate DESC, product_name) AS INTEGER) AS rank, product_name, orders, return_rate
FROM p ORDER BY return_rate DESC, product_name LIMIT 5"""

TOP_STATES_SQL = "WITH" + LABELLED + """,
r AS (SELECT delivery_state, round_even(CAST(100 AS DOUBLE) * sum(is_rto) / count(*) * 100, 0) / 100 AS return_pct
      FROM labelled WHERE delivery_state IS NOT NULL GROUP BY delivery_state),
t AS (SELECT CAST(row_number() OVER (ORDER BY return_pct DESC, delivery_state) AS INTEGER) AS rank, delivery_state, return_pct
      FROM r ORDER BY return_pct DESC, delivery_state LIMIT 3)
SELECT rank, delivery_state, return_pct, (SELECT string_agg(delivery_state, ', ' ORDER BY rank) FROM t) AS top_list
FROM t ORDER BY rank"""

TABLE_PREVIEW_SQL = "SELECT * FROM linehaul_segments ORDER BY segment_id LIMIT 5"


def _known_rate(key: str, name: str) -> str:
    """The mean label and number of rows of one group that were reported before each day asked for."""
    return f"""
{name}_known AS (
  SELECT a.{key} AS {name}_key, a.order_day AS {name}_day, avg(CAST(h.is_rto AS DOUBLE)) AS rate, count(h.is_rto) AS n
  FROM (SELECT DISTINCT {key}, order_day FROM dated WHERE {key} IS NOT NULL AND order_day IS NOT NULL) a
  LEFT JOIN dated h ON h.{key} = a.{key} AND h.updated_at < a.order_day
  GROUP BY ALL)"""


POINT_IN_TIME_RATES_SQL = f"""
WITH dated AS (
  SELECT o.sub_order_no, f.updated_at, {PARSE_DAY.format(c='o.order_date')} AS order_day, {PIN_NORM.format(c='f.pin')} AS pin_norm,
         {clean_state_sql('f.state')} AS state_clean, o.product_name,
         CASE WHEN lower(f.order_status) IN ('return', 'rto', 'cancelled') THEN 1 ELSE 0 END AS is_rto
  FROM order_exports o JOIN forward_reports f ON o.sub_order_no = f.sub_order_num
  WHERE lower(f.order_status) IN ('return', 'rto', 'cancelled', 'delivered', 'shipped')),
{_known_rate('pin_norm', 'pin')}, {_known_rate('state_clean', 'state')}, {_known_rate('product_name', 'product')}
SELECT sub_order_no, updated_at, order_day, p.rate AS pin_rto_rate, p.n AS pin_order_count, s.rate AS state_rto_rate,
       s.n AS state_order_count, t.rate AS product_rto_rate, t.n AS product_order_count
FROM dated LEFT JOIN pin_known p ON pin_norm = pin_key AND order_day = pin_day
LEFT JOIN state_known s ON state_clean = state_key AND order_day = state_day
LEFT JOIN product_known t ON product_name = product_key AND order_day = product_day"""

_LABEL = """CASE WHEN lower({c}) IN ('return', 'rto', 'cancelled') THEN 1 WHEN lower({c}) IN ('delivered', 'shipped') THEN 0 END"""

OUTCOME_MATURITY_SQL = f"""
WITH days AS (SELECT sub_order_no, min({PARSE_DAY.format(c='order_date')}) AS day FROM order_exports GROUP BY sub_order_no HAVING day IS NOT NULL),
aged AS (SELECT *, day + CAST(age_days AS INTEGER) AS limit_day FROM days, (SELECT unnest([7, 14, 21, 30]) AS age_days)),
labels AS (
  SELECT a.sub_order_no, a.day, a.age_days,
         (SELECT arg_max_null(order_status, updated_at) FROM forward_reports f WHERE f.sub_order_num = a.sub_order_no AND f.updated_at < a.limit_day) AS then_status,
         (SELECT arg_max_null(order_status, updated_at) FROM forward_reports f WHERE f.sub_order_num = a.sub_order_no) AS final_status
  FROM aged a WHERE limit_day <= (SELECT max(updated_at) FROM forward_reports))
SELECT CAST(date_trunc('month', day) AS DATE) AS order_month, CAST(age_days AS INTEGER) AS age_days, count(*) AS orders,
       count({_LABEL.format(c='then_status')}) AS labelled, avg({_LABEL.format(c='then_status')}) AS return_rate,
       count(*) FILTER (WHERE {_LABEL.format(c='then_status')} = {_LABEL.format(c='final_status')}) AS settled
FROM labels GROUP BY ALL"""

RECONCILE_ORDERS_WITH_OUTCOMES_SQL = f"""
WITH e AS (
  SELECT sub_order_no AS k, count(*) AS export_lines,
         CASE WHEN bool_and(reason_for_credit_entry = 'DELIVERED') THEN 'delivered'
              WHEN bool_and(reason_for_credit_entry IN ('RTO_COMPLETE', 'RTO_LOCKED', 'CANCELLED')) THEN 'returned' ELSE 'unclear' END AS export_outcome
  FROM order_exports GROUP BY sub_order_no),
r AS (
  SELECT sub_order_num AS k, count(*) AS report_lines,
         coalesce(CASE {_LABEL.format(c='arg_max_null(order_status, updated_at)')} WHEN 1 THEN 'returned' WHEN 0 THEN 'delivered' END, 'unclear') AS report_outcome
  FROM forward_reports GROUP BY sub_order_num)
SELECT k AS sub_order_no, coalesce(export_lines, 0) AS export_lines, coalesce(report_lines, 0) AS report_lines, export_outcome, report_outcome,
       CASE WHEN report_lines IS NULL THEN 'only_export' WHEN export_lines IS NULL THEN 'only_report'
            WHEN 'unclear' IN (export_outcome, report_outcome) THEN 'unclear' WHEN export_outcome = report_outcome THEN 'agree' ELSE 'disagree' END AS result
FROM e FULL JOIN r USING (k)"""
