"""Reference SQL (DuckDB dialect) stating what each job returns.

Every statement runs over the eight landing tables registered as views under
their own names. A shared chain of common table expressions restates the
first load into an empty warehouse with plain window functions (keep-first
per key by ``row_number``, surrogate keys as ranks in key order), so each job
is one final SELECT over it. Tests compare the Spark jobs with these
statements; the SQL is a specification, not a way the jobs run.
"""

from __future__ import annotations

# Unicode white space (tabs, newlines, no-break and ideographic spaces, ...).
_WS = (r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}"
       r"\x{205F}\x{3000}]")


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _email(x: str) -> str:
    return f"lower({_strip(x)})"


_ISO_DT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})"
_ISO_D = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DF_D = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
_DF_DT = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _shape(x: str) -> str:
    t = _strip(x)
    return (f"(CASE WHEN regexp_full_match({t}, '{_ISO_DT}') THEN 'iso_datetime' "
            f"WHEN regexp_full_match({t}, '{_ISO_D}') THEN 'iso_date' "
            f"WHEN regexp_full_match({t}, '{_DF_D}') THEN 'day_first_date' "
            f"WHEN regexp_full_match({t}, '{_DF_DT}') THEN 'day_first_datetime' END)")


def _ts(x: str) -> str:
    t = _strip(x)
    off_h = f"TRY_CAST(substr({t}, 21, 2) AS INTEGER)"
    off_m = f"TRY_CAST(substr({t}, 24, 2) AS INTEGER)"
    offset = (f"(CASE WHEN substr({t}, 20, 1) = 'Z' THEN 0 "
              f"WHEN {off_h} <= 23 AND {off_m} <= 59 THEN "
              f"(CASE WHEN substr({t}, 20, 1) = '-' THEN -1 ELSE 1 END) * ({off_h} * 60 + {off_m}) "
              f"END)")
    return (f"(CASE WHEN regexp_full_match({t}, '{_ISO_DT}') THEN "
            f"try_strptime(substr({t}, 1, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes({offset}) "
            f"WHEN regexp_full_match({t}, '{_ISO_D}') THEN try_strptime({t}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({t}, '{_DF_D}') THEN try_strptime({t}, '%d/%m/%Y') "
            f"WHEN regexp_full_match({t}, '{_DF_DT}') THEN try_strptime({t}, '%d/%m/%Y %H:%M:%S') "
            f"END)")


def _midnight(x: str) -> str:
    return f"CAST(CAST({_ts(x)} AS DATE) AS TIMESTAMP)"


def _money(x: str) -> str:
    t = _strip(x)
    return (f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DECIMAL(12,2)) END)")


def _overflow(x: str) -> str:
    t = _strip(x)
    return (f"coalesce(regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') "
            f"AND TRY_CAST({t} AS DECIMAL(12,2)) IS NULL, false)")


def _country(x: str) -> str:
    t = _strip(x)
    return (f"(CASE {t} WHEN 'MX' THEN 'Mexico' WHEN 'BR' THEN 'Brasil' "
            f"WHEN 'AR' THEN 'Argentina' WHEN 'CO' THEN 'Colombia' ELSE {t} END)")


def _too_long(x: str, n: int) -> str:
    return f"coalesce(length({x}) > {n}, false)"


def _dedup(table: str) -> str:
    return (f"SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY source_file, record_no ORDER BY landed_at) = 1")


_FIRST = "QUALIFY row_number() OVER (PARTITION BY {k} ORDER BY landed_at, source_file, record_no) = 1"

# The first load into an empty warehouse, as a chain of common table expressions.
WAREHOUSE_CTES = f"""
cm AS ({_dedup('customers_master')}),
cust_clean AS (
  SELECT customer_id, name AS full_name, {_email('email')} AS email,
         {_country('address.country')} AS country,
         lower({_strip('preferred_language')}) AS language,
         CAST({_ts('birth_date')} AS DATE) AS birth_date,
         {_ts('registration_date')} AS registration_date, phone,
         source_file, record_no, landed_at,
         CASE WHEN customer_id IS NULL THEN 'null_key'
              WHEN {_email('email')} IS NULL THEN 'null_email' END AS reason
  FROM cm),
cust_chosen AS (
  SELECT * FROM cust_clean WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id
                             ORDER BY landed_at DESC, source_file DESC, record_no ASC) = 1),
customers AS (
  SELECT row_number() OVER (ORDER BY customer_id) AS customer_pk, * FROM cust_chosen),
owners AS (
  SELECT email AS payer_email, customer_id, customer_pk FROM customers
  {_FIRST.format(k='email')}),
pt AS ({_dedup('payment_transactions')}),
pay AS (
  SELECT payment_id, transaction_id, amount, currency, status,
         coalesce({_email('paypal_email')}, {_email('email')}) AS payer_email,
         {_money('amount')} AS total_amount, {_ts('payment_date')} AS order_date,
         source_file, record_no, landed_at
  FROM pt),
pay_class AS (
  SELECT p.*, o.customer_id, o.customer_pk,
         CASE WHEN transaction_id IS NULL THEN 'null_order_id'
              WHEN total_amount IS NULL THEN 'bad_amount'
              WHEN {_too_long('status', 50)} OR {_too_long('currency', 10)} THEN 'too_long'
              WHEN p.payer_email IS NULL THEN 'no_email'
              WHEN o.customer_id IS NULL THEN 'unknown_customer' END AS reason
  FROM pay p LEFT JOIN owners o ON p.payer_email = o.payer_email),
orders_first AS (SELECT * FROM pay_class WHERE reason IS NULL {_FIRST.format(k='transaction_id')}),
orders AS (
  SELECT row_number() OVER (ORDER BY transaction_id) AS order_pk, transaction_id AS order_id,
         customer_pk, customer_id, total_amount, currency, order_date, status,
         CAST(order_date AS DATE) AS date_pk
  FROM orders_first),
quarantine AS (
  SELECT source_file, record_no, payment_id, transaction_id, amount, payer_email, reason
  FROM pay_class WHERE reason IS NOT NULL
  UNION ALL
  SELECT c.source_file, c.record_no, c.payment_id, c.transaction_id, c.amount, c.payer_email,
         'already_present'
  FROM pay_class c ANTI JOIN orders_first f USING (source_file, record_no)
  WHERE c.reason IS NULL),
cr AS ({_dedup('customer_reviews')}),
rev_class AS (
  SELECT r.review_id, r.customer_id, k.customer_pk, r.product_id, r.transaction_id, r.title,
         TRY_CAST(r.rating AS DECIMAL(2,1)) AS rating, r.comment,
         {_ts('r.review_date')} AS review_date, r.verified_purchase, r.helpful_votes,
         r.unhelpful_votes, r.source_file, r.record_no, r.landed_at,
         CASE WHEN r.review_id IS NULL THEN 'null_key'
              WHEN k.customer_id IS NULL THEN 'unknown_customer' END AS reason
  FROM cr r LEFT JOIN customers k ON r.customer_id = k.customer_id),
rev_first AS (SELECT * FROM rev_class WHERE reason IS NULL {_FIRST.format(k='review_id')}),
cp AS ({_dedup('competitor_pricing')}),
price_class AS (
  SELECT snapshot_id, our_product_id AS product_id, {_midnight('snapshot_date')} AS snapshot_date,
         {_money('our_price')} AS our_price, {_money('competitor_price')} AS competitor_price,
         competitor AS competitor_name, in_stock AS stock,
         TRY_CAST(num_reviews AS DECIMAL(12,2)) AS num_reviews,
         TRY_CAST(rating AS DECIMAL(3,2)) AS rating, competitor_url,
         source_file, record_no, landed_at,
         CASE WHEN snapshot_id IS NULL THEN 'null_key'
              WHEN {_overflow('our_price')} OR {_overflow('competitor_price')} THEN 'overflow'
         END AS reason
  FROM cp),
price_first AS (SELECT * FROM price_class WHERE reason IS NULL {_FIRST.format(k='snapshot_id')}),
ia AS ({_dedup('inventory_adjustments')}),
inv_class AS (
  SELECT adjustment_id, product_id, "type" AS movement_type, quantity_change, previous_stock,
         new_stock, warehouse, {_ts('"date"')} AS adjustment_date, "user" AS user_name, reason,
         source_file, record_no, landed_at,
         CASE WHEN adjustment_id IS NULL THEN 'null_key'
              WHEN {_too_long('"type"', 20)} OR {_too_long('warehouse', 50)} THEN 'too_long'
         END AS refusal
  FROM ia),
inv_first AS (SELECT * FROM inv_class WHERE refusal IS NULL {_FIRST.format(k='adjustment_id')}),
st AS ({_dedup('support_tickets')}),
tick_class AS (
  SELECT t.ticket_id, t.customer_id, k.customer_pk, t.transaction_id, t.subject, t.description,
         t.priority, t.status, t.category, {_ts('t.created_at')} AS created_at,
         {_ts('t.updated_at')} AS updated_at, {_ts('t.resolved_at')} AS resolved_at,
         t.assigned_to, t.resolution, t.source_file, t.record_no, t.landed_at,
         CASE WHEN t.ticket_id IS NULL THEN 'null_key'
              WHEN k.customer_id IS NULL THEN 'unknown_customer'
              WHEN {_too_long('t.priority', 20)} OR {_too_long('t.status', 20)}
                   OR {_too_long('t.category', 50)} THEN 'too_long' END AS reason
  FROM st t LEFT JOIN customers k ON t.customer_id = k.customer_id),
tick_first AS (SELECT * FROM tick_class WHERE reason IS NULL {_FIRST.format(k='ticket_id')}),
es AS ({_dedup('email_sends')}),
send_class AS (
  SELECT s.send_id, s.customer_id, k.customer_pk, s.campaign_id,
         {_ts('s.sent_date')} AS sent_date, {_ts('s.open_date')} AS open_date,
         {_ts('s.click_date')} AS click_date, {_ts('s.conversion_date')} AS conversion_date,
         s.bounced, s.bounce_reason, s.opened, s.clicked, s.converted, s.unsubscribed,
         s.source_file, s.record_no, s.landed_at,
         CASE WHEN s.send_id IS NULL THEN 'null_key'
              WHEN k.customer_id IS NULL THEN 'unknown_customer' END AS reason
  FROM es s LEFT JOIN customers k ON s.customer_id = k.customer_id),
send_first AS (SELECT * FROM send_class WHERE reason IS NULL {_FIRST.format(k='send_id')}),
mc AS ({_dedup('marketing_campaigns')}),
camp_class AS (
  SELECT campaign_id, name, channel, {_money('budget')} AS budget,
         CASE WHEN impressions BETWEEN -2147483648 AND 2147483647 THEN CAST(impressions AS INTEGER) END AS impressions,
         CASE WHEN clicks BETWEEN -2147483648 AND 2147483647 THEN CAST(clicks AS INTEGER) END AS clicks,
         CASE WHEN conversions BETWEEN -2147483648 AND 2147483647 THEN CAST(conversions AS INTEGER) END AS conversions,
         {_money('revenue_generated')} AS revenue_generated,
         {_midnight('start_date')} AS start_date, {_midnight('end_date')} AS end_date,
         target_audience.age_range AS age_range, source_file, record_no, landed_at,
         CASE WHEN campaign_id IS NULL THEN 'null_key'
              WHEN {_too_long('channel', 50)} THEN 'too_long'
              WHEN {_overflow('budget')} OR {_overflow('revenue_generated')}
                   OR NOT coalesce(impressions BETWEEN -2147483648 AND 2147483647, true)
                   OR NOT coalesce(clicks BETWEEN -2147483648 AND 2147483647, true)
                   OR NOT coalesce(conversions BETWEEN -2147483648 AND 2147483647, true)
                   THEN 'overflow' END AS reason
  FROM mc),
camp_first AS (SELECT * FROM camp_class WHERE reason IS NULL {_FIRST.format(k='campaign_id')}),
product_sightings AS (
  SELECT product_id, 0 AS priority, 'reviews' AS source, review_date AS seen_at FROM rev_first
  UNION ALL SELECT product_id, 1, 'competitor_pricing', snapshot_date FROM price_first
  UNION ALL SELECT product_id, 2, 'inventory_adjustments', adjustment_date FROM inv_first),
products AS (
  SELECT DISTINCT product_id, CAST(NULL AS VARCHAR) AS product_name,
         CAST(NULL AS VARCHAR) AS category, CAST(NULL AS VARCHAR) AS subcategory,
         CAST(NULL AS VARCHAR) AS brand
  FROM product_sightings WHERE product_id IS NOT NULL),
first_source AS (
  SELECT product_id, min(priority) AS priority FROM product_sightings
  WHERE product_id IS NOT NULL GROUP BY product_id),
first_last AS (
  SELECT s.product_id, any_value(s.source) AS source, min(s.seen_at) AS first_seen,
         max(s.seen_at) AS last_seen
  FROM product_sightings s JOIN first_source f USING (product_id, priority)
  GROUP BY s.product_id),
dim_products AS (
  SELECT row_number() OVER (ORDER BY product_id) AS product_pk, product_id, first_seen, last_seen
  FROM first_last),
reviews AS (
  SELECT row_number() OVER (ORDER BY review_id) AS review_pk, r.review_id, r.customer_pk,
         r.customer_id, r.product_id, r.transaction_id, r.title, r.rating, r.comment,
         r.review_date, r.verified_purchase, r.helpful_votes, r.unhelpful_votes,
         CAST(r.review_date AS DATE) AS date_pk, d.product_pk
  FROM rev_first r LEFT JOIN dim_products d USING (product_id)),
competitor_pricing AS (
  SELECT row_number() OVER (ORDER BY snapshot_id) AS pricing_pk, p.snapshot_id, p.product_id,
         p.snapshot_date, p.our_price, p.competitor_price, p.competitor_name, p.stock,
         p.num_reviews, p.rating, p.competitor_url, d.product_pk
  FROM price_first p LEFT JOIN dim_products d USING (product_id)),
inventory AS (
  SELECT row_number() OVER (ORDER BY adjustment_id) AS inv_pk, i.adjustment_id, i.product_id,
         i.movement_type, i.quantity_change, i.previous_stock, i.new_stock, i.warehouse,
         i.adjustment_date, i.user_name, i.reason, CAST(i.adjustment_date AS DATE) AS date_pk,
         d.product_pk
  FROM inv_first i LEFT JOIN dim_products d USING (product_id)),
tickets AS (
  SELECT row_number() OVER (ORDER BY ticket_id) AS ticket_pk, ticket_id, customer_pk,
         customer_id, transaction_id, subject, description, priority, status, category,
         created_at, updated_at, resolved_at, assigned_to, resolution,
         CAST(created_at AS DATE) AS date_pk
  FROM tick_first),
sends AS (
  SELECT row_number() OVER (ORDER BY send_id) AS send_pk, send_id, customer_pk, customer_id,
         campaign_id, sent_date, open_date, click_date, conversion_date, bounced, bounce_reason,
         opened, clicked, converted, unsubscribed, CAST(sent_date AS DATE) AS sent_date_pk,
         CAST(open_date AS DATE) AS open_date_pk
  FROM send_first),
campaigns AS (
  SELECT row_number() OVER (ORDER BY campaign_id) AS campaign_pk, campaign_id, name, channel,
         budget, impressions, clicks, conversions, revenue_generated, start_date, end_date,
         CASE WHEN len(string_split(age_range, '-')) >= 2
               AND regexp_full_match({_strip("string_split(age_range, '-')[1]")}, '[+-]?[0-9]+')
               AND regexp_full_match({_strip("string_split(age_range, '-')[2]")}, '[+-]?[0-9]+')
               AND TRY_CAST({_strip("string_split(age_range, '-')[1]")} AS INTEGER) IS NOT NULL
               AND TRY_CAST({_strip("string_split(age_range, '-')[2]")} AS INTEGER) IS NOT NULL
              THEN TRY_CAST({_strip("string_split(age_range, '-')[1]")} AS INTEGER) END AS age_min,
         CASE WHEN len(string_split(age_range, '-')) >= 2
               AND regexp_full_match({_strip("string_split(age_range, '-')[1]")}, '[+-]?[0-9]+')
               AND regexp_full_match({_strip("string_split(age_range, '-')[2]")}, '[+-]?[0-9]+')
               AND TRY_CAST({_strip("string_split(age_range, '-')[1]")} AS INTEGER) IS NOT NULL
               AND TRY_CAST({_strip("string_split(age_range, '-')[2]")} AS INTEGER) IS NOT NULL
              THEN TRY_CAST({_strip("string_split(age_range, '-')[2]")} AS INTEGER) END AS age_max,
         CAST(start_date AS DATE) AS start_date_pk, CAST(end_date AS DATE) AS end_date_pk
  FROM camp_first),
dim_date AS (
  SELECT CAST(d AS DATE) AS date_pk, CAST(year(d) AS INTEGER) AS year,
         CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
         strftime(d, '%B') AS month_name, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
         CAST(day(d) AS INTEGER) AS day_of_month, strftime(d, '%A') AS day_name,
         isodow(d) IN (6, 7) AS is_weekend
  FROM generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY) g(d)),
per_customer AS (
  SELECT customer_id, sum(total_amount) AS total_sales, count(*) AS total_orders,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM orders GROUP BY customer_id)
"""


def _with(select: str) -> str:
    return f"WITH {WAREHOUSE_CTES.strip()}\n{select.strip()}\n"


ORDER_COLS = ("order_pk, order_id, customer_pk, customer_id, total_amount, currency, order_date, "
              "status, date_pk")
CUSTOMER_COLS = ("customer_id, full_name, email, country, language, birth_date, "
                 "registration_date")

# Per-record cleaning rules.
NORMALIZED_EMAILS_SQL = f"""
SELECT source_file, record_no, customer_id, email AS raw_email, {_email('email')} AS email
FROM ({_dedup('customers_master')})
"""
PARSED_PAYMENT_DATES_SQL = f"""
SELECT source_file, record_no, payment_id, payment_date, refund_date,
       {_ts('payment_date')} AS payment_ts, {_ts('refund_date')} AS refund_ts
FROM ({_dedup('payment_transactions')})
"""
COERCED_AMOUNTS_SQL = f"""
SELECT source_file, record_no, payment_id, amount, fees, {_money('amount')} AS amount_value,
       {_money('fees')} AS fees_value
FROM ({_dedup('payment_transactions')})
"""
STANDARDIZED_COUNTRIES_SQL = f"""
SELECT source_file, record_no, customer_id, address.country AS raw_country,
       {_country('address.country')} AS country
FROM ({_dedup('customers_master')})
"""
NORMALIZED_LANGUAGES_SQL = f"""
SELECT source_file, record_no, customer_id, preferred_language,
       lower({_strip('preferred_language')}) AS language
FROM ({_dedup('customers_master')})
"""
PAYER_EMAILS_SQL = f"""
SELECT source_file, record_no, payment_id, transaction_id,
       coalesce({_email('paypal_email')}, {_email('email')}) AS payer_email
FROM ({_dedup('payment_transactions')})
"""
ORDER_TYPE_PROBLEMS_SQL = f"""
SELECT source_file, record_no, field, payment_id, problem FROM (
  SELECT source_file, record_no, 'transaction_id' AS field, payment_id, 'too_long' AS problem
  FROM pt WHERE {_too_long('transaction_id', 100)}
  UNION ALL SELECT source_file, record_no, 'status', payment_id, 'too_long' FROM pt
  WHERE {_too_long('status', 50)}
  UNION ALL SELECT source_file, record_no, 'currency', payment_id, 'too_long' FROM pt
  WHERE {_too_long('currency', 10)}
  UNION ALL SELECT source_file, record_no, 'amount', payment_id, 'overflow' FROM pt
  WHERE {_overflow('amount')})
"""
ORDER_TYPE_PROBLEMS_SQL = f"WITH pt AS ({_dedup('payment_transactions')})\n" + ORDER_TYPE_PROBLEMS_SQL

_DATE_COLUMNS = {
    "customers_master": ("registration_date", "birth_date"),
    "payment_transactions": ("payment_date", "refund_date"),
    "customer_reviews": ("review_date",),
    "competitor_pricing": ("snapshot_date",),
    "support_tickets": ("created_at", "updated_at", "resolved_at"),
    "email_sends": ("sent_date", "open_date", "click_date", "conversion_date"),
    "inventory_adjustments": ("date",),
    "marketing_campaigns": ("start_date", "end_date"),
}
DATE_FORMAT_COUNTS_SQL = "SELECT table_name, column_name, format, count(*) AS \"values\" FROM (\n" + \
    "\n  UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
        f"CASE WHEN \"{c}\" IS NULL THEN 'null' WHEN {_ts(chr(34) + c + chr(34))} IS NULL "
        f"THEN 'unparseable' ELSE {_shape(chr(34) + c + chr(34))} END AS format "
        f"FROM ({_dedup(t)})"
        for t, cols in _DATE_COLUMNS.items() for c in cols) + \
    "\n) GROUP BY table_name, column_name, format\n"

SPLIT_AGE_RANGES_SQL = _with("""
SELECT source_file, record_no, campaign_id, age_range,
       CASE WHEN ok THEN TRY_CAST(p1 AS INTEGER) END AS age_min,
       CASE WHEN ok THEN TRY_CAST(p2 AS INTEGER) END AS age_max
FROM (
  SELECT *, coalesce(len(parts) >= 2 AND regexp_full_match(p1, '[+-]?[0-9]+')
                     AND regexp_full_match(p2, '[+-]?[0-9]+')
                     AND TRY_CAST(p1 AS INTEGER) IS NOT NULL
                     AND TRY_CAST(p2 AS INTEGER) IS NOT NULL, false) AS ok
  FROM (
    SELECT source_file, record_no, campaign_id, target_audience.age_range AS age_range,
           string_split(target_audience.age_range, '-') AS parts,
           """ + _strip("string_split(target_audience.age_range, '-')[1]") + """ AS p1,
           """ + _strip("string_split(target_audience.age_range, '-')[2]") + """ AS p2
    FROM mc))
""")

# Loads.
ASSIGNED_CUSTOMER_KEYS_SQL = _with("SELECT customer_id, customer_pk FROM customers")
PAYMENT_CUSTOMER_MATCHES_SQL = _with("""
SELECT p.source_file, p.record_no, p.payment_id, p.transaction_id, p.payer_email, c.customer_id
FROM pay p LEFT JOIN customers c ON p.payer_email = c.email
""")
QUARANTINED_PAYMENTS_SQL = _with("SELECT * FROM quarantine")
LOADED_COMPETITOR_PRICES_SQL = _with("SELECT * FROM competitor_pricing")
LOADED_SUPPORT_TICKETS_SQL = _with("SELECT * FROM tickets")
LOADED_MARKETING_SENDS_SQL = _with("SELECT * FROM sends")
LOADED_CAMPAIGNS_SQL = _with("SELECT * FROM campaigns")
LOADED_INVENTORY_SQL = _with("SELECT * FROM inventory")
LANDING_REJECT_COUNTS_SQL = _with("""
SELECT entity, reason, count(*) AS rows FROM (
  SELECT 'customers' AS entity, reason FROM cust_clean WHERE reason IS NOT NULL
  UNION ALL SELECT 'orders', reason FROM quarantine WHERE reason <> 'already_present'
  UNION ALL SELECT 'reviews', reason FROM rev_class WHERE reason IS NOT NULL
  UNION ALL SELECT 'competitor_pricing', reason FROM price_class WHERE reason IS NOT NULL
  UNION ALL SELECT 'support_tickets', reason FROM tick_class WHERE reason IS NOT NULL
  UNION ALL SELECT 'marketing_sends', reason FROM send_class WHERE reason IS NOT NULL
  UNION ALL SELECT 'campaigns', reason FROM camp_class WHERE reason IS NOT NULL
  UNION ALL SELECT 'inventory_adjustments', refusal FROM inv_class WHERE refusal IS NOT NULL)
GROUP BY entity, reason
""")
LOAD_AUDIT_COUNTS_SQL = _with("""
SELECT entity, rows_read, rows_loaded, rows_rejected,
       rows_read - rows_loaded - rows_rejected AS rows_superseded
FROM (
  SELECT 'customers' AS entity, (SELECT count(*) FROM cm) AS rows_read,
         (SELECT count(*) FROM customers) AS rows_loaded,
         (SELECT count(*) FROM cust_clean WHERE reason IS NOT NULL) AS rows_rejected
  UNION ALL SELECT 'orders', (SELECT count(*) FROM pt), (SELECT count(*) FROM orders),
         (SELECT count(*) FROM quarantine WHERE reason <> 'already_present')
  UNION ALL SELECT 'reviews', (SELECT count(*) FROM cr), (SELECT count(*) FROM rev_first),
         (SELECT count(*) FROM rev_class WHERE reason IS NOT NULL)
  UNION ALL SELECT 'competitor_pricing', (SELECT count(*) FROM cp),
         (SELECT count(*) FROM price_first),
         (SELECT count(*) FROM price_class WHERE reason IS NOT NULL)
  UNION ALL SELECT 'support_tickets', (SELECT count(*) FROM st), (SELECT count(*) FROM tick_first),
         (SELECT count(*) FROM tick_class WHERE reason IS NOT NULL)
  UNION ALL SELECT 'marketing_sends', (SELECT count(*) FROM es), (SELECT count(*) FROM send_first),
         (SELECT count(*) FROM send_class WHERE reason IS NOT NULL)
  UNION ALL SELECT 'campaigns', (SELECT count(*) FROM mc), (SELECT count(*) FROM camp_first),
         (SELECT count(*) FROM camp_class WHERE reason IS NOT NULL)
  UNION ALL SELECT 'inventory_adjustments', (SELECT count(*) FROM ia),
         (SELECT count(*) FROM inv_first),
         (SELECT count(*) FROM inv_class WHERE refusal IS NOT NULL))
""")

# Dimensions.
PRODUCTS_VIEW_SQL = _with("SELECT * FROM products")
PRODUCT_DIMENSION_IN_KEY_ORDER_SQL = _with("""
SELECT product_pk, product_id, CAST(NULL AS VARCHAR) AS product_name,
       CAST(NULL AS VARCHAR) AS category, CAST(NULL AS VARCHAR) AS subcategory,
       CAST(NULL AS VARCHAR) AS brand, first_seen, last_seen
FROM dim_products ORDER BY product_pk
""")
PRODUCT_FIRST_LAST_SEEN_SQL = _with("SELECT product_id, source, first_seen, last_seen FROM first_last")
PRODUCT_KEYS_ON_FACTS_SQL = _with("""
SELECT 'reviews' AS fact, review_id AS fact_id, product_id, product_pk FROM reviews
UNION ALL SELECT 'competitor_pricing', snapshot_id, product_id, product_pk FROM competitor_pricing
UNION ALL SELECT 'inventory_adjustments', adjustment_id, product_id, product_pk FROM inventory
""")
CUSTOMER_DIMENSION_SQL = _with(f"SELECT customer_pk, {CUSTOMER_COLS} FROM customers")
FIRST_TWENTY_CUSTOMERS_SQL = _with(f"SELECT {CUSTOMER_COLS} FROM customers ORDER BY customer_id LIMIT 20")
CALENDAR_SQL = _with("SELECT * FROM dim_date")

# KPIs and views.
SALES_PER_CUSTOMER_SQL = _with("""
SELECT p.customer_id, c.full_name, CAST(p.total_sales AS DECIMAL(22,2)) AS total_sales
FROM per_customer p JOIN customers c USING (customer_id) ORDER BY total_sales DESC
""")
ORDERS_PER_COUNTRY_SQL = _with("""
SELECT c.country, count(*) AS total_orders FROM orders o JOIN customers c USING (customer_id)
GROUP BY c.country ORDER BY total_orders DESC
""")
AVERAGE_TICKET_SQL = _with(
    "SELECT CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_ticket FROM orders")
AVERAGE_TICKET_PER_COUNTRY_SQL = _with("""
SELECT c.country, CAST(sum(o.total_amount) AS DOUBLE) / count(*) AS avg_ticket
FROM orders o JOIN customers c USING (customer_id) GROUP BY c.country
""")
AVERAGE_TICKET_PER_CUSTOMER_SQL = _with("""
SELECT customer_id, CAST(total_sales AS DOUBLE) / total_orders AS avg_ticket FROM per_customer
""")
ORDERS_PER_DAY_SQL = _with("""
SELECT CAST(order_date AS DATE) AS order_date, count(*) AS total_orders FROM orders
GROUP BY 1 ORDER BY 1 NULLS LAST
""")
ORDER_PROFILE_SQL = _with("""
SELECT min(order_date) AS first_order, max(order_date) AS last_order,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_value,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM orders
""")
CUSTOMER_PROFILE_SQL = _with("""
SELECT count(*) AS total_customers, count(DISTINCT country) AS unique_countries FROM customers
""")
SALES_BY_CUSTOMER_VIEW_SQL = _with("""
SELECT p.customer_id, c.full_name, c.email, c.country,
       CAST(p.total_sales AS DECIMAL(22,2)) AS total_sales, p.total_orders,
       CAST(p.total_sales AS DOUBLE) / p.total_orders AS avg_ticket,
       p.first_order_date, p.last_order_date
FROM per_customer p JOIN customers c USING (customer_id)
""")
SALES_BY_COUNTRY_VIEW_SQL = _with("""
SELECT c.country, CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS total_sales,
       count(*) AS total_orders, CAST(sum(o.total_amount) AS DOUBLE) / count(*) AS avg_ticket
FROM orders o JOIN customers c USING (customer_id) GROUP BY c.country
""")
AVERAGE_TICKET_VIEW_SQL = _with(
    "SELECT CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_ticket_global FROM orders")
SALES_BY_DATE_VIEW_SQL = _with("""
SELECT d.date_pk, d.year, d.month, d.month_name, d.week_of_year, d.day_of_month,
       CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS total_sales, count(*) AS total_orders
FROM orders o JOIN dim_date d ON o.date_pk = d.date_pk
GROUP BY ALL ORDER BY d.date_pk
""")
REVIEWS_BY_PRODUCT_VIEW_SQL = _with("""
SELECT p.product_id, p.product_name, count(r.review_id) AS total_reviews,
       avg(CAST(r.rating AS DOUBLE)) AS avg_rating
FROM products p LEFT JOIN reviews r USING (product_id) GROUP BY p.product_id, p.product_name
""")
COMPETITORS_BY_PRODUCT_VIEW_SQL = _with("""
SELECT p.product_id, p.product_name, c.competitor_name,
       avg(CAST(c.competitor_price AS DOUBLE)) AS avg_competitor_price,
       avg(CAST(c.our_price AS DOUBLE)) AS avg_our_price
FROM products p LEFT JOIN competitor_pricing c USING (product_id)
GROUP BY p.product_id, p.product_name, c.competitor_name
""")
INVENTORY_BY_PRODUCT_VIEW_SQL = _with("""
SELECT p.product_id, p.product_name, CAST(sum(i.quantity_change) AS BIGINT) AS net_stock_change,
       max(i.new_stock) AS latest_stock_level
FROM products p LEFT JOIN inventory i USING (product_id) GROUP BY p.product_id, p.product_name
""")
MARKETING_PERFORMANCE_VIEW_SQL = _with("""
SELECT campaign_id, count(*) AS emails_sent, count(*) FILTER (WHERE opened) AS opens,
       count(*) FILTER (WHERE clicked) AS clicks, count(*) FILTER (WHERE converted) AS conversions
FROM sends GROUP BY campaign_id
""")
SALES_BY_CURRENCY_MONTH_SQL = _with("""
SELECT currency, CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_sales, count(*) AS total_orders
FROM orders GROUP BY 1, 2
""")
TICKET_RESOLUTION_SUMMARY_SQL = _with("""
SELECT priority, status, count(*) AS tickets, count(resolved_at) AS resolved_tickets,
       avg(epoch_us(resolved_at) - epoch_us(created_at)) / 3600000000.0 AS avg_resolution_hours
FROM tickets GROUP BY priority, status
""")
DAILY_STOCK_SQL = _with("""
SELECT p.product_id, p.warehouse, CAST(d.day AS DATE) AS stock_day,
       (SELECT count(*) FROM inventory i WHERE i.product_id IS NOT DISTINCT FROM p.product_id
          AND i.warehouse IS NOT DISTINCT FROM p.warehouse AND CAST(i.adjustment_date AS DATE) = d.day) AS movements,
       CAST((SELECT coalesce(sum(coalesce(quantity_change, 0)), 0) FROM inventory i
          WHERE i.product_id IS NOT DISTINCT FROM p.product_id AND i.warehouse IS NOT DISTINCT FROM p.warehouse
          AND CAST(i.adjustment_date AS DATE) = d.day) AS BIGINT) AS net_change,
       s.new_stock AS closing_stock, s.new_stock <= 0 AS out_of_stock
FROM (SELECT product_id, warehouse, min(CAST(adjustment_date AS DATE)) AS first_day FROM inventory
      WHERE adjustment_date IS NOT NULL GROUP BY ALL) p
JOIN (SELECT CAST(unnest(generate_series(greatest(min(CAST(adjustment_date AS DATE)), DATE '2023-01-01'),
                                         least(max(CAST(adjustment_date AS DATE)), DATE '2025-12-31'),
                                         INTERVAL 1 DAY)) AS DATE) AS day FROM inventory) d ON d.day >= p.first_day
JOIN (SELECT *, lead(CAST(adjustment_date AS DATE)) OVER (PARTITION BY product_id, warehouse
             ORDER BY adjustment_date, adjustment_id) AS next_day
      FROM inventory WHERE adjustment_date IS NOT NULL) s
  ON s.product_id IS NOT DISTINCT FROM p.product_id AND s.warehouse IS NOT DISTINCT FROM p.warehouse
 AND CAST(s.adjustment_date AS DATE) <= d.day AND (s.next_day IS NULL OR s.next_day > d.day)""")
PAYMENT_RETRIES_SQL = f"""
WITH p AS (SELECT payment_id, transaction_id, payment_method, lower({_strip('status')}) AS status,
                  CAST({_ts('payment_date')} AS DATE) AS day, source_file, record_no
           FROM ({_dedup('payment_transactions')})),
     f AS (SELECT payment_method, day, (SELECT min(c.day) FROM p c WHERE c.status = 'completed'
             AND c.transaction_id = p.transaction_id AND c.day >= p.day) AS recovered
           FROM p WHERE status = 'failed')
SELECT payment_method, count(*) AS failed_payments, count(recovered) AS recovered_payments,
       count(recovered) / count(*) AS recovery_rate, avg(recovered - day) AS avg_days_to_recovery
FROM f GROUP BY payment_method"""
CAMPAIGN_ROI_SQL = _with("""
SELECT c.campaign_id, c.channel, c.budget, c.revenue_generated,
       CASE WHEN c.budget <> 0 THEN CAST(c.revenue_generated - c.budget AS DOUBLE)
            / CAST(c.budget AS DOUBLE) END AS roi,
       coalesce(f.emails_sent, 0) AS emails_sent, coalesce(f.conversions, 0) AS conversions,
       CASE WHEN coalesce(f.emails_sent, 0) > 0
            THEN CAST(f.conversions AS DOUBLE) / f.emails_sent END AS mail_conversion_rate
FROM campaigns c LEFT JOIN (
  SELECT campaign_id, count(*) AS emails_sent, count(*) FILTER (WHERE converted) AS conversions
  FROM sends GROUP BY campaign_id) f USING (campaign_id)
""")
COMPETITOR_PRICE_GAP_SQL = _with("""
SELECT product_id, competitor_name, snapshot_id, snapshot_date, our_price, competitor_price,
       CAST(competitor_price - our_price AS DECIMAL(13,2)) AS gap,
       CASE WHEN our_price <> 0 THEN CAST(competitor_price - our_price AS DOUBLE)
            / CAST(our_price AS DOUBLE) END AS gap_pct
FROM competitor_pricing
WHERE snapshot_date IS NOT NULL AND our_price IS NOT NULL AND competitor_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id, competitor_name
                           ORDER BY snapshot_date DESC, snapshot_id DESC) = 1
""")
INVENTORY_PROBLEMS_SQL = _with("""
SELECT * FROM (
  SELECT adjustment_id, product_id, warehouse, previous_stock, quantity_change, new_stock,
         CAST(previous_stock AS BIGINT) + quantity_change AS expected_stock,
         CASE WHEN previous_stock IS NULL OR quantity_change IS NULL OR new_stock IS NULL
              THEN 'null_value'
              WHEN CAST(previous_stock AS BIGINT) + quantity_change <> new_stock THEN 'mismatch'
              WHEN new_stock < 0 THEN 'negative' END AS problem
  FROM inventory) WHERE problem IS NOT NULL
""")
CUSTOMER_360_SQL = _with("""
SELECT c.customer_id, c.country, coalesce(o.n, 0) AS total_orders,
       coalesce(CAST(o.s AS DECIMAL(22,2)), 0) AS total_sales, o.last_order_date,
       coalesce(r.n, 0) AS reviews, r.avg_rating, coalesce(t.n, 0) AS tickets,
       coalesce(t.open_n, 0) AS open_tickets, coalesce(s.n, 0) AS sends,
       coalesce(s.opens, 0) AS opens, coalesce(s.clicks, 0) AS clicks,
       coalesce(s.conversions, 0) AS conversions
FROM customers c
LEFT JOIN (SELECT customer_id, count(*) n, sum(total_amount) s, max(order_date) last_order_date
           FROM orders GROUP BY 1) o USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) n, avg(CAST(rating AS DOUBLE)) avg_rating
           FROM reviews GROUP BY 1) r USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) n,
                  count(*) FILTER (WHERE status IS DISTINCT FROM 'resolved') open_n
           FROM tickets GROUP BY 1) t USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) n, count(*) FILTER (WHERE opened) opens,
                  count(*) FILTER (WHERE clicked) clicks,
                  count(*) FILTER (WHERE converted) conversions
           FROM sends GROUP BY 1) s USING (customer_id)
""")

# Quality checks.
ORPHAN_ORDERS_SQL = _with(f"""
SELECT {ORDER_COLS} FROM orders WHERE customer_pk NOT IN (SELECT customer_pk FROM customers)
""")
CUSTOMERS_WITHOUT_ORDERS_SQL = _with(f"""
SELECT {CUSTOMER_COLS} FROM customers WHERE customer_pk NOT IN (SELECT customer_pk FROM orders)
""")
NEGATIVE_AMOUNTS_SQL = _with(f"SELECT {ORDER_COLS} FROM orders WHERE total_amount < 0")
DUPLICATE_EMAILS_SQL = _with("""
SELECT email, count(*) AS count FROM customers GROUP BY email HAVING count(*) > 1
""")
NULL_CRITICAL_FIELDS_SQL = _with(f"""
SELECT {ORDER_COLS} FROM orders WHERE order_id IS NULL OR total_amount IS NULL
""")
ORPHAN_REVIEW_PRODUCTS_SQL = _with("""
SELECT DISTINCT product_id FROM reviews WHERE product_id NOT IN (SELECT product_id FROM products)
""")
ORPHAN_REVIEW_PRODUCT_KEYS_SQL = _with("""
SELECT DISTINCT product_pk FROM reviews
WHERE product_pk IS NOT NULL AND product_pk NOT IN (SELECT product_pk FROM dim_products)
""")
WAREHOUSE_ROW_COUNTS_SQL = _with("""
SELECT 'customers' AS table_name, count(*) AS total_rows FROM customers
UNION ALL SELECT 'orders', count(*) FROM orders
UNION ALL SELECT 'reviews', count(*) FROM reviews
UNION ALL SELECT 'competitor_pricing', count(*) FROM competitor_pricing
UNION ALL SELECT 'support_tickets', count(*) FROM tickets
UNION ALL SELECT 'marketing_sends', count(*) FROM sends
UNION ALL SELECT 'campaigns', count(*) FROM campaigns
UNION ALL SELECT 'inventory_adjustments', count(*) FROM inventory
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
""")
WAREHOUSE_TABLE_SIZES_SQL = WAREHOUSE_ROW_COUNTS_SQL.replace("AS total_rows", "AS row_count")
LANDING_SIZES_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS source, count(*) AS rows, count(*) > 0 AS passed FROM {t}"
    for t in _DATE_COLUMNS)
LANDING_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS source, count(*) AS rows, "
    f"count(DISTINCT (source_file, record_no)) AS distinct_records, "
    f"count(DISTINCT source_file) AS files, min(landed_at) AS first_landed, "
    f"max(landed_at) AS last_landed FROM {t}" for t in _DATE_COLUMNS)
MISSING_REQUIRED_COLUMNS_SQL = ("SELECT CAST(NULL AS VARCHAR) AS source, "
                                "CAST(NULL AS VARCHAR) AS column_name WHERE false")

# Streaming loads: their final state equals the batch load's.
STREAMED_ORDERS_SQL = _with("""
SELECT order_id, customer_id, total_amount, currency, order_date, status, date_pk FROM orders
""")
STREAMED_DAILY_SALES_SQL = _with("""
SELECT CAST(order_date AS DATE) AS order_day, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_sales,
       count(*) AS total_orders
FROM orders WHERE order_date IS NOT NULL GROUP BY 1
""")
STREAMED_CUSTOMERS_SQL = _with(f"SELECT {CUSTOMER_COLS} FROM customers")
STREAMED_STOCK_LEVELS_SQL = _with(f"""
, moved AS (SELECT * FROM inv_class WHERE adjustment_id IS NOT NULL {_FIRST.format(k='adjustment_id')})
SELECT product_id, warehouse, CAST(sum(quantity_change) AS BIGINT) AS net_change,
       count(*) AS movements,
       arg_max(new_stock, (adjustment_date, adjustment_id))
         FILTER (WHERE adjustment_date IS NOT NULL) AS last_stock
FROM moved GROUP BY product_id, warehouse
""")

ORACLE_SQL: dict[str, str] = {
    "normalize_emails": NORMALIZED_EMAILS_SQL,
    "parse_timestamps": PARSED_PAYMENT_DATES_SQL,
    "coerce_amounts": COERCED_AMOUNTS_SQL,
    "split_age_range": SPLIT_AGE_RANGES_SQL,
    "standardize_country": STANDARDIZED_COUNTRIES_SQL,
    "normalize_language": NORMALIZED_LANGUAGES_SQL,
    "resolve_order_email": PAYER_EMAILS_SQL,
    "conform_order_types": ORDER_TYPE_PROBLEMS_SQL,
    "date_format_profile": DATE_FORMAT_COUNTS_SQL,
    "match_payments_to_customers": PAYMENT_CUSTOMER_MATCHES_SQL,
    "assign_customer_keys": ASSIGNED_CUSTOMER_KEYS_SQL,
    "quarantine_payments": QUARANTINED_PAYMENTS_SQL,
    "load_competitor_prices": LOADED_COMPETITOR_PRICES_SQL,
    "load_support_tickets": LOADED_SUPPORT_TICKETS_SQL,
    "load_marketing_sends": LOADED_MARKETING_SENDS_SQL,
    "load_campaigns": LOADED_CAMPAIGNS_SQL,
    "load_inventory": LOADED_INVENTORY_SQL,
    "landing_rejects_report": LANDING_REJECT_COUNTS_SQL,
    "load_audit_counts": LOAD_AUDIT_COUNTS_SQL,
    "products_view": PRODUCTS_VIEW_SQL,
    "product_first_last_seen": PRODUCT_FIRST_LAST_SEEN_SQL,
    "list_dim_products": PRODUCT_DIMENSION_IN_KEY_ORDER_SQL,
    "attach_product_keys": PRODUCT_KEYS_ON_FACTS_SQL,
    "dim_customers": CUSTOMER_DIMENSION_SQL,
    "preview_customers": FIRST_TWENTY_CUSTOMERS_SQL,
    "build_dim_date": CALENDAR_SQL,
    "sales_per_customer": SALES_PER_CUSTOMER_SQL,
    "orders_per_country": ORDERS_PER_COUNTRY_SQL,
    "average_ticket": AVERAGE_TICKET_SQL,
    "average_ticket_per_country": AVERAGE_TICKET_PER_COUNTRY_SQL,
    "average_ticket_per_customer": AVERAGE_TICKET_PER_CUSTOMER_SQL,
    "orders_per_day": ORDERS_PER_DAY_SQL,
    "order_profile": ORDER_PROFILE_SQL,
    "customer_profile": CUSTOMER_PROFILE_SQL,
    "vw_sales_by_customer": SALES_BY_CUSTOMER_VIEW_SQL,
    "vw_sales_by_country": SALES_BY_COUNTRY_VIEW_SQL,
    "vw_avg_ticket": AVERAGE_TICKET_VIEW_SQL,
    "vw_sales_by_date": SALES_BY_DATE_VIEW_SQL,
    "vw_reviews_by_product": REVIEWS_BY_PRODUCT_VIEW_SQL,
    "vw_competitors_by_product": COMPETITORS_BY_PRODUCT_VIEW_SQL,
    "vw_inventory_by_product": INVENTORY_BY_PRODUCT_VIEW_SQL,
    "vw_marketing_performance": MARKETING_PERFORMANCE_VIEW_SQL,
    "sales_by_currency_month": SALES_BY_CURRENCY_MONTH_SQL,
    "ticket_resolution_summary": TICKET_RESOLUTION_SUMMARY_SQL,
    "campaign_roi": CAMPAIGN_ROI_SQL,
    "competitor_price_gap": COMPETITOR_PRICE_GAP_SQL,
    "inventory_consistency_check": INVENTORY_PROBLEMS_SQL,
    "daily_inventory_snapshot": DAILY_STOCK_SQL,
    "payment_retry_outcomes": PAYMENT_RETRIES_SQL,
    "customer_360": CUSTOMER_360_SQL,
    "orphan_orders": ORPHAN_ORDERS_SQL,
    "customers_without_orders": CUSTOMERS_WITHOUT_ORDERS_SQL,
    "negative_amounts": NEGATIVE_AMOUNTS_SQL,
    "duplicate_emails": DUPLICATE_EMAILS_SQL,
    "null_critical_fields": NULL_CRITICAL_FIELDS_SQL,
    "orphan_review_products": ORPHAN_REVIEW_PRODUCTS_SQL,
    "orphan_review_product_keys": ORPHAN_REVIEW_PRODUCT_KEYS_SQL,
    "check_sources_not_empty": LANDING_SIZES_SQL,
    "extract_landing_sources": LANDING_PROFILE_SQL,
    "check_required_columns": MISSING_REQUIRED_COLUMNS_SQL,
}
