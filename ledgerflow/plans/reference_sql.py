"""Reference SQL (DuckDB dialect) stating what the batch reports return.

Each statement reads the landed tables registered as views under their own names and
recomputes a report from scratch with plain SQL: typing, rules, top-1 per key, history,
parent checks and the sales fact. Tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

# Accepted layouts of landed text, as in the strict parsers.
_INT = "[+-]?[0-9]+"
_DEC = "[+-]?[0-9]+(\\.[0-9]{1,2})?"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TS = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?"


def _typed(col: str, pattern: str, type_: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), '{pattern}') THEN TRY_CAST(trim({col}) AS {type_}) END AS {col}"


BRONZE_CUSTOMERS_SQL = f"""
SELECT {_typed('customer_id', _INT, 'BIGINT')}, customer_name, email, phone, city, state, country,
       {_typed('signup_date', _DATE, 'DATE')}, {_typed('updated_at', _TS, 'TIMESTAMP')},
       landed_at AS _ingested_at, source_file AS _source_file
FROM landed_customers"""

BRONZE_PRODUCTS_SQL = f"""
SELECT product_id, product_name, category, {_typed('price', _DEC, 'DECIMAL(12,2)')}, currency,
       {_typed('launch_date', _DATE, 'DATE')}, {_typed('updated_at', _TS, 'TIMESTAMP')},
       landed_at AS _ingested_at, source_file AS _source_file
FROM landed_products"""

BRONZE_ORDERS_SQL = f"""
SELECT order_id, {_typed('customer_id', _INT, 'BIGINT')}, product_id, {_typed('quantity', _INT, 'INTEGER')},
       {_typed('order_date', _TS, 'TIMESTAMP')}, {_typed('updated_at', _TS, 'TIMESTAMP')}, order_status,
       landed_at AS _ingested_at, source_file AS _source_file
FROM landed_orders"""

BRONZE_PAYMENTS_SQL = f"""
SELECT payment_id, order_id, {_typed('amount', _DEC, 'DECIMAL(12,2)')}, payment_mode,
       {_typed('payment_ts', _TS, 'TIMESTAMP')}, payment_status,
       landed_at AS _ingested_at, source_file AS _source_file
FROM landed_payments"""

BRONZE_SHIPMENTS_SQL = f"""
SELECT shipment_event_id, order_id, {_typed('event_ts', _TS, 'TIMESTAMP')}, status, carrier,
       landed_at AS _ingested_at, source_file AS _source_file
FROM landed_shipments"""


def _reasons(*parts: str) -> str:
    return "coalesce(concat_ws('; ', " + ", ".join(parts) + "), '')"


def _nulls(*cols: str) -> list[str]:
    return [f"CASE WHEN {c} IS NULL THEN '{c} is null' END" for c in cols]


CUSTOMER_REASON = _reasons(
    *_nulls("customer_id", "customer_name", "email"),
    "CASE WHEN email IS NOT NULL AND NOT regexp_full_match(email, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+') THEN 'invalid email' END",
    *_nulls("country", "signup_date", "updated_at"),
    "CASE WHEN signup_date > DATE '2025-01-01' THEN 'signup_date is future' END",
)
PRODUCT_REASON = _reasons(
    *_nulls("product_id", "product_name", "category", "price", "currency", "launch_date", "updated_at"),
    "CASE WHEN price < 0 THEN 'price is negative' END",
)
ORDER_REASON = _reasons(
    *_nulls("order_id", "customer_id", "product_id", "quantity", "order_date", "updated_at", "order_status"),
    "CASE WHEN quantity <= 0 THEN 'quantity is not positive' END",
)
PAYMENT_REASON = _reasons(
    *_nulls("payment_id", "order_id", "amount", "payment_mode", "payment_ts", "payment_status"),
    "CASE WHEN amount <= 0 THEN 'amount is not positive' END",
)
SHIPMENT_REASON = _reasons(*_nulls("shipment_event_id", "order_id", "event_ts", "status"))


def _validated(bronze: str, reason: str) -> str:
    return f"SELECT *, {reason} AS dq_reason, {reason} = '' AS dq_pass FROM ({bronze})"


def _newest(source: str, key: str, order: str) -> str:
    return (
        f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS _rn "
        f"FROM ({source})) WHERE _rn = 1"
    )


def _desc(*cols: str) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


VALID_CUSTOMERS_SQL = f"SELECT * EXCLUDE (dq_reason, dq_pass) FROM ({_validated(BRONZE_CUSTOMERS_SQL, CUSTOMER_REASON)}) WHERE dq_pass"

_TRACKED = ("customer_name", "email", "phone", "city", "state", "country", "signup_date")

CUSTOMER_HISTORY_SQL = f"""
WITH inst AS ({_newest(VALID_CUSTOMERS_SQL, 'customer_id, updated_at', _desc('_ingested_at', *_TRACKED, '_source_file'))}),
lagged AS (
  SELECT *, row_number() OVER w AS _pos, {", ".join(f"lag({c}) OVER w AS _p_{c}" for c in _TRACKED)}
  FROM inst WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
),
kept AS (
  SELECT * FROM lagged
  WHERE _pos = 1 OR NOT ({" AND ".join(f"{c} IS NOT DISTINCT FROM _p_{c}" for c in _TRACKED)})
)
SELECT customer_id, {", ".join(_TRACKED)}, updated_at AS effective_from,
       coalesce(lead(updated_at) OVER w, TIMESTAMP '9999-12-31 00:00:00') AS effective_to,
       lead(updated_at) OVER w IS NULL AS is_current
FROM kept WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)"""

CURRENT_CUSTOMERS_SQL = f"SELECT * FROM ({CUSTOMER_HISTORY_SQL}) WHERE is_current"

SILVER_PRODUCTS_SQL = _newest(
    f"SELECT * EXCLUDE (dq_reason, dq_pass) FROM ({_validated(BRONZE_PRODUCTS_SQL, PRODUCT_REASON)}) WHERE dq_pass",
    "product_id",
    _desc("updated_at", "_ingested_at", "product_name", "category", "price", "currency", "launch_date", "_source_file"),
)

NEWEST_ORDERS_SQL = _newest(
    f"SELECT * EXCLUDE (dq_reason, dq_pass) FROM ({_validated(BRONZE_ORDERS_SQL, ORDER_REASON)}) WHERE dq_pass",
    "order_id",
    _desc("updated_at", "_ingested_at", "customer_id", "product_id", "quantity", "order_date", "order_status", "_source_file"),
)

ORDER_INTEGRITY_ERRORS_SQL = f"""
SELECT order_id, 'REFERENTIAL_INTEGRITY' AS error_type, 'customer_id does not exist' AS error_reason
FROM ({NEWEST_ORDERS_SQL}) o WHERE NOT EXISTS (SELECT 1 FROM ({CURRENT_CUSTOMERS_SQL}) c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT order_id, 'REFERENTIAL_INTEGRITY', 'product_id does not exist'
FROM ({NEWEST_ORDERS_SQL}) o WHERE NOT EXISTS (SELECT 1 FROM ({SILVER_PRODUCTS_SQL}) p WHERE p.product_id = o.product_id)"""

SILVER_ORDERS_SQL = f"""
SELECT * FROM ({NEWEST_ORDERS_SQL}) o
WHERE EXISTS (SELECT 1 FROM ({CURRENT_CUSTOMERS_SQL}) c WHERE c.customer_id = o.customer_id)
  AND EXISTS (SELECT 1 FROM ({SILVER_PRODUCTS_SQL}) p WHERE p.product_id = o.product_id)"""

NEWEST_PAYMENTS_SQL = _newest(
    f"SELECT * EXCLUDE (dq_reason, dq_pass) FROM ({_validated(BRONZE_PAYMENTS_SQL, PAYMENT_REASON)}) WHERE dq_pass",
    "payment_id",
    _desc("payment_ts", "_ingested_at", "order_id", "amount", "payment_mode", "payment_status", "_source_file"),
)

NEWEST_SHIPMENTS_SQL = _newest(
    f"SELECT * EXCLUDE (dq_reason, dq_pass) FROM ({_validated(BRONZE_SHIPMENTS_SQL, SHIPMENT_REASON)}) WHERE dq_pass",
    "shipment_event_id",
    _desc("event_ts", "_ingested_at", "order_id", "status", "carrier", "_source_file"),
)

SILVER_PAYMENTS_SQL = f"SELECT * FROM ({NEWEST_PAYMENTS_SQL}) p WHERE p.order_id IN (SELECT order_id FROM ({SILVER_ORDERS_SQL}))"
SILVER_SHIPMENTS_SQL = f"SELECT * FROM ({NEWEST_SHIPMENTS_SQL}) s WHERE s.order_id IN (SELECT order_id FROM ({SILVER_ORDERS_SQL}))"

PAYMENT_SUMMARY_SQL = f"""
SELECT order_id, CAST(sum(amount) AS DECIMAL(22,2)) AS total_paid, max(payment_ts) AS latest_payment_ts
FROM ({SILVER_PAYMENTS_SQL}) GROUP BY order_id"""

PAYMENT_SUMMARY_BY_STATUS_SQL = f"""
SELECT order_id, CAST(sum(amount) AS DECIMAL(22,2)) AS total_paid, max(payment_ts) AS latest_payment_ts
FROM ({SILVER_PAYMENTS_SQL}) WHERE payment_status = 'SUCCESS' GROUP BY order_id"""

LATEST_SHIPMENT_SQL = f"""
SELECT order_id, status AS shipment_status, carrier AS shipment_carrier, event_ts AS latest_shipment_ts
FROM ({_newest(SILVER_SHIPMENTS_SQL, 'order_id', 'event_ts DESC, shipment_event_id DESC')})"""

ENRICH_ORDERS_SQL = f"""
SELECT o.order_id, o.order_date, o.order_status, o.customer_id, c.customer_name, c.city, c.state, c.country,
       c.effective_from, o.product_id, p.product_name, p.category, p.price, p.updated_at AS product_updated_at,
       o.quantity, o.updated_at AS order_updated_at, ps.total_paid, ps.latest_payment_ts,
       ls.shipment_status, ls.shipment_carrier, ls.latest_shipment_ts
FROM ({SILVER_ORDERS_SQL}) o
LEFT JOIN ({CURRENT_CUSTOMERS_SQL}) c ON c.customer_id = o.customer_id
LEFT JOIN ({SILVER_PRODUCTS_SQL}) p ON p.product_id = o.product_id
LEFT JOIN ({PAYMENT_SUMMARY_SQL}) ps ON ps.order_id = o.order_id
LEFT JOIN ({LATEST_SHIPMENT_SQL}) ls ON ls.order_id = o.order_id"""

_LAST_CHANGE = "greatest(order_updated_at, effective_from, product_updated_at, latest_payment_ts, latest_shipment_ts)"

SALES_MEASURES_SQL = f"""
SELECT order_id, CAST(price * quantity AS DECIMAL(24,2)) AS gross_revenue,
       CAST(coalesce(total_paid, 0) AS DECIMAL(22,2)) AS total_paid, {_LAST_CHANGE} AS updated_at
FROM ({ENRICH_ORDERS_SQL})"""

FACT_SALES_SQL = f"""
SELECT order_id, order_date, order_status, customer_id, customer_name, city, state, country, product_id,
       product_name, category, price AS unit_price, quantity, CAST(price * quantity AS DECIMAL(24,2)) AS gross_revenue,
       CAST(coalesce(total_paid, 0) AS DECIMAL(22,2)) AS total_paid, latest_payment_ts, shipment_status,
       shipment_carrier, latest_shipment_ts, {_LAST_CHANGE} AS updated_at,
       TIMESTAMP '2025-01-02 00:00:00' AS _ingested_at
FROM ({ENRICH_ORDERS_SQL})"""

ORDER_LOOKUP_SQL = f"""
SELECT order_id, order_status, total_paid, latest_payment_ts, shipment_status, shipment_carrier
FROM ({FACT_SALES_SQL}) WHERE order_id = 'O0000000000'"""

CHANGE_CHECKS_SQL = f"""
SELECT 'customers' AS source, count(*) AS changed_rows FROM ({BRONZE_CUSTOMERS_SQL}) WHERE customer_id = 100001
UNION ALL SELECT 'products', count(*) FROM ({BRONZE_PRODUCTS_SQL}) WHERE product_id = 'P00000000'
UNION ALL SELECT 'orders', count(*) FROM ({BRONZE_ORDERS_SQL}) WHERE order_id = 'O0000000000' AND order_status = 'SHIPPED'
UNION ALL SELECT 'payments', count(*) FROM ({BRONZE_PAYMENTS_SQL}) WHERE order_id = 'O0000000000'
UNION ALL SELECT 'shipments', count(*) FROM ({BRONZE_SHIPMENTS_SQL}) WHERE order_id = 'O0000000000'"""

HIGH_WATERMARK_SQL = f"SELECT max(payment_ts) AS max_ts FROM ({BRONZE_PAYMENTS_SQL})"

_FP_PARTS = ", ".join(
    [
        "coalesce(CAST(customer_id AS VARCHAR), '<NULL>')",
        *[f"coalesce({c}, '<NULL>')" for c in ("customer_name", "email", "phone", "city", "state", "country")],
        "coalesce(strftime(signup_date, '%Y-%m-%d'), '<NULL>')",
        "coalesce(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'), '<NULL>')",
        "coalesce(strftime(_ingested_at, '%Y-%m-%d %H:%M:%S.%f'), '<NULL>')",
        "coalesce(_source_file, '<NULL>')",
    ]
)

ROW_FINGERPRINT_SQL = f"SELECT *, sha256(concat_ws('||', {_FP_PARTS})) AS dq_record_id FROM ({BRONZE_CUSTOMERS_SQL})"

CONTROL_REPORT_SQL = "SELECT * FROM process_control ORDER BY source_name"

SEED_CONTROL_ROWS_SQL = """
SELECT * FROM process_control
UNION ALL
SELECT s.* FROM (VALUES ('customers', 'effective_from', TIMESTAMP '1900-01-01 00:00:00', 'SUCCESS'),
                        ('products', 'updated_at', TIMESTAMP '1900-01-01 00:00:00', 'SUCCESS'),
                        ('orders', 'updated_at', TIMESTAMP '1900-01-01 00:00:00', 'SUCCESS'),
                        ('payments', 'payment_ts', TIMESTAMP '1900-01-01 00:00:00', 'SUCCESS'),
                        ('shipments', 'event_ts', TIMESTAMP '1900-01-01 00:00:00', 'SUCCESS'))
       AS s(source_name, watermark_column, last_watermark, status)
WHERE s.source_name NOT IN (SELECT source_name FROM process_control)"""

ROWS_SINCE_WATERMARK_SQL = f"""
SELECT * FROM ({SILVER_ORDERS_SQL})
WHERE updated_at > coalesce((SELECT max(last_watermark) FROM process_control WHERE source_name = 'orders'),
                            TIMESTAMP '1900-01-01 00:00:00')"""

ORACLE_SQL: dict[str, str] = {
    "type_customers": BRONZE_CUSTOMERS_SQL,
    "type_products": BRONZE_PRODUCTS_SQL,
    "type_orders": BRONZE_ORDERS_SQL,
    "type_payments": BRONZE_PAYMENTS_SQL,
    "type_shipments": BRONZE_SHIPMENTS_SQL,
    "validate_customers": _validated(BRONZE_CUSTOMERS_SQL, CUSTOMER_REASON),
    "validate_products": _validated(BRONZE_PRODUCTS_SQL, PRODUCT_REASON),
    "validate_orders": _validated(BRONZE_ORDERS_SQL, ORDER_REASON),
    "validate_payments": _validated(BRONZE_PAYMENTS_SQL, PAYMENT_REASON),
    "validate_shipments": _validated(BRONZE_SHIPMENTS_SQL, SHIPMENT_REASON),
    "row_fingerprint": ROW_FINGERPRINT_SQL,
    "customer_history_build": CUSTOMER_HISTORY_SQL,
    "current_customer_versions": CURRENT_CUSTOMERS_SQL,
    "silver_products": SILVER_PRODUCTS_SQL,
    "silver_orders": SILVER_ORDERS_SQL,
    "silver_payments": SILVER_PAYMENTS_SQL,
    "silver_shipments": SILVER_SHIPMENTS_SQL,
    "order_integrity_errors": ORDER_INTEGRITY_ERRORS_SQL,
    "change_checks": CHANGE_CHECKS_SQL,
    "high_watermark": HIGH_WATERMARK_SQL,
    "control_report": CONTROL_REPORT_SQL,
    "seed_control_rows": SEED_CONTROL_ROWS_SQL,
    "rows_since_watermark": ROWS_SINCE_WATERMARK_SQL,
}
