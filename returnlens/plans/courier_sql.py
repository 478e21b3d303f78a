"""Reference SQL (DuckDB dialect) stating what the courier jobs return."""

from returnlens.plans.orders_sql import LABELLED, PIN_NORM, clean_state_sql

_STRIP = r"regexp_replace(delivery_status, '^[\t\n\x0B\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0B\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g')"
_FAILED = f"CASE WHEN upper({_STRIP}) IN ('RTO', 'RTO DELIVERED', 'UNDELIVERED', 'RETURNED') THEN 1 ELSE 0 END"
_DAYS = "(epoch_us(delivered_at) - epoch_us(booked_at)) / 86400000000.0"

_FLAGS = """
flags AS (
  SELECT *, CASE WHEN receiver_address IS NOT NULL THEN
              CASE WHEN regexp_matches(receiver_address, '\\b[0-9]+([/-][0-9]+)?\\b', 'i') THEN 1 ELSE 0 END END AS has_building,
            CASE WHEN receiver_address IS NOT NULL THEN
              CASE WHEN regexp_matches(receiver_address, '\\b[0-9]{6}\\b', 'i') THEN 1 ELSE 0 END END AS has_pincode,
            CASE WHEN receiver_address IS NOT NULL THEN
              CASE WHEN regexp_matches(receiver_address, '(near|opposite|beside)', 'i') THEN 1 ELSE 0 END END AS has_landmark,
            CASE WHEN receiver_address IS NOT NULL THEN
              CASE WHEN regexp_matches(receiver_address, '(road|rd|street|lane)', 'i') THEN 1 ELSE 0 END END AS has_road,
            CASE WHEN receiver_address IS NOT NULL THEN
              CASE WHEN regexp_matches(receiver_address, '(sector|colony|nagar)', 'i') THEN 1 ELSE 0 END END AS has_area,
            CASE WHEN receiver_address IS NOT NULL THEN
              CASE WHEN contains(lower(receiver_address), lower(receiver_city)) THEN 1 ELSE 0 END END AS has_city,
            CAST(length(receiver_address) AS INTEGER) AS address_length
  FROM courier_shipments),
scored AS (
  SELECT *, CAST(0.25 AS DOUBLE) * has_building + CAST(0.25 AS DOUBLE) * has_pincode + CAST(0.15 AS DOUBLE) * has_road
            + CAST(0.15 AS DOUBLE) * has_area + CAST(0.1 AS DOUBLE) * has_landmark + CAST(0.1 AS DOUBLE) * has_city AS completeness
  FROM flags)"""

ADDRESS_COMPLETENESS_SQL = "WITH" + _FLAGS + """
SELECT consignment_no, has_building, has_pincode, has_landmark, has_road, has_area, has_city, address_length, completeness
FROM scored"""

COURIER_STATE_ROLLUP_SQL = f"""
WITH s AS (SELECT {clean_state_sql('receiver_state')} AS state, {_FAILED} AS f, {_DAYS} AS d FROM courier_shipments)
SELECT state, count(*) AS shipments, CAST(sum(f) AS DOUBLE) / count(*) AS rto_rate, avg(d) AS avg_days
FROM s WHERE state IS NOT NULL GROUP BY state"""

COURIER_PIN_ROLLUP_SQL = "WITH" + _FLAGS + f""",
p AS (SELECT {PIN_NORM.format(c='receiver_pincode')} AS pincode, {_FAILED} AS f, {_DAYS} AS d, * FROM scored),
a AS (SELECT pincode, count(*) AS total_shipments, CAST(sum(f) AS BIGINT) AS failed_shipments, avg(d) AS avg_delivery_days,
             avg(completeness) AS avg_address_quality, avg(has_building) AS avg_has_building, avg(has_pincode) AS avg_has_pincode,
             avg(has_landmark) AS avg_has_landmark, avg(address_length) AS avg_address_length
      FROM p WHERE pincode IS NOT NULL GROUP BY pincode HAVING count(*) >= 3)
SELECT pincode, total_shipments, failed_shipments, CAST(failed_shipments AS DOUBLE) / total_shipments AS failure_rate,
       avg_delivery_days, 1.0 - CAST(failed_shipments AS DOUBLE) / total_shipments AS delivery_success_rate,
       avg_address_quality, avg_has_building, avg_has_pincode, avg_has_landmark, avg_address_length
FROM a"""

MISSING_VALUE_POLICY_SQL = """
WITH kept AS (SELECT * FROM courier_shipments WHERE booked_at IS NOT NULL AND receiver_pincode IS NOT NULL),
m AS (SELECT quantile_cont(declared_value, 0.5) AS med FROM kept)
SELECT consignment_no, booked_at, delivered_at, sender_pincode, receiver_pincode, receiver_state, receiver_city,
       receiver_address, delivery_status, attempts, weight_grams, coalesce(payment_mode, 'unknown') AS payment_mode,
       coalesce(declared_value, (SELECT med FROM m)) AS declared_value
FROM kept"""

_BRACKETS = r"\(([^()]*)\)[^()]*$"
LINEHAUL_STATE_ROLLUP_SQL = f"""
WITH s AS (
  SELECT DISTINCT ON (segment_id) *, {clean_state_sql(f"regexp_extract(destination_name, '{_BRACKETS}', 1)")} AS state
  FROM linehaul_segments WHERE regexp_matches(destination_name, '{_BRACKETS}'))
SELECT state, count(*) AS segments, count(DISTINCT trip_uuid) AS trips,
       sum(actual_minutes) FILTER (WHERE planned_minutes IS NOT NULL) / nullif(sum(planned_minutes), 0) AS delay_ratio,
       avg(CASE WHEN actual_minutes > planned_minutes THEN 1.0 ELSE 0.0 END) FILTER (WHERE planned_minutes IS NOT NULL) AS late_share,
       avg(actual_km) AS avg_km
FROM s GROUP BY state"""

ENRICH_ORDERS_WITH_COURIERS_SQL = "WITH" + LABELLED + f""",
keyed AS (SELECT sub_order_no, is_rto, {PIN_NORM.format(c='pin')} AS pin_norm, {clean_state_sql('delivery_state')} AS state_clean FROM labelled)
SELECT k.*, p.total_shipments AS pin_shipments, p.failure_rate AS pin_failure_rate, p.avg_delivery_days AS pin_avg_days,
       p.avg_address_quality AS pin_address_quality, s.shipments AS state_shipments, s.rto_rate AS state_failure_rate,
       s.avg_days AS state_avg_days, l.delay_ratio AS linehaul_delay_ratio
FROM keyed k LEFT JOIN ({COURIER_PIN_ROLLUP_SQL}) p ON p.pincode = k.pin_norm
LEFT JOIN ({COURIER_STATE_ROLLUP_SQL}) s ON s.state = k.state_clean LEFT JOIN ({LINEHAUL_STATE_ROLLUP_SQL}) l ON l.state = k.state_clean"""

PIN_DIRECTORY_MATCH_SQL = f"""
WITH matched AS (
  SELECT CASE WHEN pin IS NULL THEN 'missing' WHEN pincode IS NULL THEN 'unknown' ELSE 'found' END AS pin_status,
         {clean_state_sql('state_name')} AS directory_state, {clean_state_sql('state')} AS typed_state
  FROM forward_reports LEFT JOIN pin_directory ON pincode = {PIN_NORM.format(c='pin')})
SELECT pin_status, directory_state, typed_state, count(*) AS n_lines, directory_state = typed_state AS states_agree,
       (SELECT avg(CASE WHEN pin_status = 'found' THEN 1.0 ELSE 0.0 END) FROM matched WHERE pin_status <> 'missing') AS pin_found_share,
       (SELECT avg(CASE WHEN directory_state = typed_state THEN 1.0 ELSE 0.0 END) FROM matched
        WHERE directory_state IS NOT NULL AND typed_state IS NOT NULL) AS state_agree_share
FROM matched GROUP BY ALL"""
