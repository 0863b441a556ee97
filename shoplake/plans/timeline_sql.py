"""Reference SQL (DuckDB dialect) of the jobs about change over time.

Each statement says plainly what a job returns, with correlated lookups where the job sorts and
merges. Tests compare the two.
"""

from __future__ import annotations

from shoplake.plans.oracle import _country, _dedup, _email, _strip, _ts, _with

CREDITED_ORDERS_SQL = _with("""
SELECT o.order_id, o.customer_id, o.total_amount, o.order_date, s.send_id, s.campaign_id, s.click_date
FROM orders o LEFT JOIN sends s ON s.send_id = (
  SELECT c.send_id FROM sends c
  WHERE c.clicked AND c.customer_id = o.customer_id AND c.click_date <= o.order_date
  ORDER BY c.click_date DESC, c.send_id DESC LIMIT 1)
""")

CUSTOMER_HISTORY_SQL = f"""
WITH cleaned AS (
  SELECT customer_id, name AS full_name, {_email('email')} AS email, {_country('address.country')} AS country,
         lower({_strip('preferred_language')}) AS language, CAST({_ts('birth_date')} AS DATE) AS birth_date,
         {_ts('registration_date')} AS registration_date, landed_at, source_file, record_no
  FROM ({_dedup('customers_master')})),
batches AS (
  SELECT * FROM cleaned WHERE customer_id IS NOT NULL AND email IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, source_file ORDER BY record_no) = 1),
marked AS (
  SELECT *, row(full_name, email, country, language, birth_date, registration_date) AS now,
         lag(now) OVER (PARTITION BY customer_id ORDER BY landed_at, source_file) AS before
  FROM batches),
starts AS (SELECT * FROM marked WHERE before IS NULL OR now IS DISTINCT FROM before)
SELECT customer_id,
       CAST(row_number() OVER w AS INTEGER) AS version, full_name, email, country, language, birth_date,
       registration_date, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to,
       lead(source_file) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at, source_file)
"""

MONTHLY_DOLLAR_SALES_SQL = _with(f"""
, rates AS (
  SELECT upper({_strip('to_currency')}) AS currency, CAST({_ts('rate_date')} AS DATE) AS day,
         CAST({_strip('exchange_rate')} AS DOUBLE) AS rate
  FROM exchange_rates
  WHERE upper({_strip('from_currency')}) = 'USD' AND {_ts('rate_date')} IS NOT NULL
    AND regexp_full_match({_strip('exchange_rate')}, '[0-9]+(\\.[0-9]+)?')
    AND TRY_CAST({_strip('exchange_rate')} AS DOUBLE) > 0
  QUALIFY row_number() OVER (PARTITION BY currency, day ORDER BY landed_at DESC, source_file DESC, record_no DESC) = 1),
converted AS (
  SELECT o.*, c.country, CASE WHEN upper({_strip('o.currency')}) = 'USD' AND o.order_date IS NOT NULL THEN 1
    ELSE (SELECT r.rate FROM rates r WHERE r.currency = upper({_strip('o.currency')})
          AND r.day <= CAST(o.order_date AS DATE) ORDER BY r.day DESC LIMIT 1) END AS rate
  FROM orders o JOIN customers c USING (customer_id))
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, country,
       coalesce(sum(CAST(total_amount AS DOUBLE) / rate), 0) AS sales_usd, count(rate) AS converted_orders,
       count(*) - count(rate) AS unconverted_orders
FROM converted GROUP BY ALL
""")

COHORT_RETENTION_SQL = _with("""
, months AS (SELECT CAST(m AS DATE) AS m FROM generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) g(m)),
active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM orders
           WHERE order_date IS NOT NULL),
cohorts AS (SELECT customer_id, CAST(date_trunc('month', registration_date) AS DATE) AS cohort FROM customers),
sizes AS (SELECT cohort, count(*) AS n FROM cohorts JOIN months ON m = cohort GROUP BY cohort)
SELECT s.cohort AS cohort_month, months.m AS order_month,
       CAST(datediff('month', s.cohort, months.m) AS INTEGER) AS months_since, s.n AS cohort_size,
       count(a.customer_id) AS ordering_customers,
       count(a.customer_id) FILTER (WHERE EXISTS (FROM active e WHERE e.customer_id = a.customer_id AND e.m < a.m))
         AS returning_customers,
       returning_customers / s.n AS retention
FROM sizes s JOIN months ON months.m > s.cohort AND months.m <= (SELECT max(m) FROM active WHERE m <= DATE '2025-12-01')
LEFT JOIN (SELECT * FROM active JOIN cohorts USING (customer_id)) a ON a.cohort = s.cohort AND a.m = months.m
GROUP BY s.cohort, months.m, s.n
""")

PRICE_PERIODS_SQL = _with("""
, days AS (
  SELECT product_id, competitor_name, CAST(snapshot_date AS DATE) AS day, competitor_price
  FROM price_first WHERE snapshot_date IS NOT NULL AND competitor_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, competitor_name, day ORDER BY snapshot_id DESC) = 1),
marked AS (
  SELECT *, lag(competitor_price) OVER w IS DISTINCT FROM competitor_price AS starts
  FROM days WINDOW w AS (PARTITION BY product_id, competitor_name ORDER BY day)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY product_id, competitor_name ORDER BY day) AS run
  FROM marked),
periods AS (
  SELECT product_id, competitor_name, run, min(day) AS valid_from, max(day) AS last_seen,
         any_value(competitor_price) AS competitor_price, count(*) AS days_seen
  FROM numbered GROUP BY ALL)
SELECT product_id, competitor_name, valid_from, last_seen, lead(valid_from) OVER w AS valid_to, competitor_price,
       days_seen, CAST(competitor_price - lag(competitor_price) OVER w AS DECIMAL(13,2)) AS price_change
FROM periods WINDOW w AS (PARTITION BY product_id, competitor_name ORDER BY run)
""")

TICKET_STATES_SQL = _with("""
, records AS (SELECT * FROM tick_class WHERE reason IS NULL)
SELECT ticket_id, customer_id, priority, status, assigned_to, updated_at, resolved_at, resolution,
       count(*) OVER t AS states, min(created_at) OVER t AS created_at, min(resolved_at) OVER t AS first_resolved_at
FROM records WINDOW t AS (PARTITION BY ticket_id)
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST, landed_at DESC,
                           source_file DESC, record_no DESC) = 1
""")

TICKET_BACKLOG_SQL = f"""
WITH tickets AS (
  SELECT CAST(created_at AS DATE) AS opened, created_at, first_resolved_at,
         CASE WHEN first_resolved_at IS NOT NULL
              THEN greatest(CAST(first_resolved_at AS DATE), CAST(created_at AS DATE)) END AS closed
  FROM ({TICKET_STATES_SQL}) WHERE created_at IS NOT NULL),
bounds AS (
  SELECT greatest(min(opened), DATE '2023-01-01') AS a, least(greatest(max(opened), max(closed)), DATE '2025-12-31') AS b
  FROM tickets HAVING count(*) > 0),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS ticket_day FROM bounds)
SELECT ticket_day,
       (SELECT count(*) FROM tickets WHERE opened = ticket_day) AS tickets_opened,
       (SELECT count(*) FROM tickets WHERE closed = ticket_day) AS tickets_closed,
       (SELECT count(*) FROM tickets WHERE opened <= ticket_day AND (closed IS NULL OR closed > ticket_day)) AS tickets_pending,
       (SELECT avg(epoch_us(first_resolved_at) - epoch_us(created_at)) / 3.6e9 FROM tickets
        WHERE closed = ticket_day) AS avg_resolution_hours
FROM days
"""

REVIEWED_TOGETHER_SQL = _with("""
, seen AS (SELECT DISTINCT customer_id, product_id FROM rev_first WHERE product_id IS NOT NULL),
common AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS n
           FROM seen a JOIN seen b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY n DESC, other_product_id) AS suggestion_rank,
       other_product_id, n AS common_customers,
       n / (SELECT count(*) FROM seen WHERE seen.product_id = common.product_id) AS share
FROM common QUALIFY suggestion_rank <= 10
""")

CATEGORY_SCORECARD_SQL = _with(f"""
, catalog AS (
  SELECT product_id, nullif(lower({_strip('category')}), '') AS category FROM product_catalog
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY landed_at DESC, source_file DESC, record_no DESC) = 1),
p AS (SELECT product_id, catalog.category FROM products LEFT JOIN catalog USING (product_id)),
gaps AS (
  SELECT product_id, CAST(competitor_price - our_price AS DOUBLE) / nullif(CAST(our_price AS DOUBLE), 0) AS gap_pct
  FROM price_first WHERE snapshot_date IS NOT NULL AND our_price IS NOT NULL AND competitor_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, competitor_name ORDER BY snapshot_date DESC, snapshot_id DESC) = 1)
SELECT category, count(*) AS products,
       (SELECT count(*) FROM rev_first JOIN p q USING (product_id) WHERE q.category IS NOT DISTINCT FROM p.category) AS reviews,
       (SELECT avg(CAST(rating AS DOUBLE)) FROM rev_first JOIN p q USING (product_id)
        WHERE q.category IS NOT DISTINCT FROM p.category) AS avg_rating,
       (SELECT avg(gap_pct) FROM gaps JOIN p q USING (product_id) WHERE q.category IS NOT DISTINCT FROM p.category) AS avg_price_gap,
       (SELECT coalesce(sum(quantity_change), 0) FROM inv_first JOIN p q USING (product_id)
        WHERE q.category IS NOT DISTINCT FROM p.category) AS net_stock_change
FROM p GROUP BY category
""")

#: Each job's statement, by the job's name.
TIMELINE_SQL = {
    "campaign_order_attribution": CREDITED_ORDERS_SQL,
    "customer_history": CUSTOMER_HISTORY_SQL,
    "monthly_sales_in_dollars": MONTHLY_DOLLAR_SALES_SQL,
    "customer_cohort_retention": COHORT_RETENTION_SQL,
    "ticket_current_state": TICKET_STATES_SQL,
    "daily_ticket_backlog": TICKET_BACKLOG_SQL,
    "products_reviewed_together": REVIEWED_TOGETHER_SQL,
    "category_scorecard": CATEGORY_SCORECARD_SQL,
    "competitor_price_periods": PRICE_PERIODS_SQL,
}
