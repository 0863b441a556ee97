"""Jobs about change over time, against reference SQL and hand-worked rows."""

import datetime as dt

import pytest

from shoplake.operators import estimates as E
from shoplake.operators import timelines as TL
from shoplake.plans import timeline_jobs
from shoplake.plans.timeline_sql import TIMELINE_SQL
from tests.compare import diff, duck, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(TIMELINE_SQL))
def test_reference_sql(spark, data_dir, name, folder):
    landing = f"{data_dir}/{folder}"
    cols, expected = rows_of_sql(duck(landing), TIMELINE_SQL[name])
    found = getattr(timeline_jobs, name)(spark, landing)
    assert found.columns == cols and expected
    problems = diff(rows_of_spark(found), expected)
    assert not problems, problems


def day(text):
    return dt.datetime.fromisoformat(text)


def test_last_click_before_each_order(spark):
    noon = "2024-03-02T12:00:00"
    sends = spark.createDataFrame([
        ("a", "s1", "c1", True, day("2024-03-01")), ("a", "s2", None, True, day(noon)),
        ("a", "s3", "c3", True, day(noon)), ("a", "s4", "c4", True, day("2024-03-02T12:00:01")),
        ("a", "s5", "c5", False, day(noon)), ("a", "s6", "c6", True, None), ("b", "s7", "c7", True, day("2024-03-05"))],
        "customer_id string, send_id string, campaign_id string, clicked boolean, click_date timestamp_ntz")
    placed = {"tie": ("a", noon), "midnight": ("a", "2024-03-02"), "same": ("a", "2024-03-01"),
              "days later": ("a", "2024-05-01"), "before": ("a", "2024-02-29"), "never": ("c", noon),
              "undated": ("a", None), "too early": ("b", "2024-03-04T23:59:59")}
    # One very busy customer: every order finds the same click among a thousand of its day.
    busy = [("busy", f"b{i:04}", "cb", True, dt.datetime(2024, 6, 1) + dt.timedelta(seconds=i)) for i in range(1000)]
    sends = sends.union(spark.createDataFrame(busy, sends.schema))
    rows = [(order, customer, 1, at and day(at)) for order, (customer, at) in placed.items()]
    rows += [(f"o{i}", "busy", 1, dt.datetime(2024, 6, 1, 0, 5)) for i in range(1000)]
    orders = spark.createDataFrame(rows, "order_id string, customer_id string, total_amount long, order_date timestamp_ntz")
    found = {r.order_id: r.send_id for r in TL.credited_orders(orders, sends).collect()}
    assert len(found) == len(rows)
    assert {found.pop(f"o{i}") for i in range(1000)} == {"b0300"}
    assert found == {"tie": "s3", "midnight": "s1", "same": "s1", "days later": "s4", "before": None,
                     "never": None, "undated": None, "too early": None}


def customer(spark, *rows):
    """Made-up exports of one customer: (file number, record, mail, city's country)."""
    return spark.createDataFrame(
        [("C1", "Ana", mail, None, "2024-01-05", None, None, "es", (None, None, None, country),
          f"f{file}", record, dt.datetime(2024, file, 1)) for file, record, mail, country in rows],
        "customer_id string, name string, email string, phone string, registration_date string, birth_date string, "
        "gender string, preferred_language string, address struct<street: string, city: string, state: string, "
        "country: string>, source_file string, record_no long, landed_at timestamp_ntz")


def test_versions_of_a_customer(spark):
    first = customer(spark, (1, 0, "a@x.example", "MX"), (2, 0, "A@x.example ", "Mexico"), (3, 5, "b@x.example", "MX"),
                     (3, 2, "c@x.example", None), (4, 0, None, "BR"))
    later = customer(spark, (5, 1, "c@x.example", None), (6, 0, "a@x.example", "MX"))

    def versions(history):
        return [(r.version, r.email, r.country, r.valid_from.month, r.valid_to and r.valid_to.month, r.is_current)
                for r in sorted(history.collect(), key=lambda r: r.version)]

    whole = [(1, "a@x.example", "Mexico", 1, 3, False), (2, "c@x.example", None, 3, 6, False),
             (3, "a@x.example", "Mexico", 6, None, True)]
    history = TL.customer_versions(first)
    assert versions(history) == [whole[0], (2, "c@x.example", None, 3, None, True)]
    assert versions(TL.customer_versions(first, history)) == versions(history)
    assert versions(TL.customer_versions(later, history)) == whole
    assert versions(TL.customer_versions(first.union(later))) == whole


def test_sales_at_each_days_rate(spark):
    landed = dt.datetime(2024, 1, 1)
    rates = TL.daily_rates(spark.createDataFrame(
        [("USD", "MXN", dt.date(2024, 1, 5), "20", landed, "a", 0), ("USD", "MXN", dt.date(2024, 1, 5), "10.0", landed, "b", 0),
         ("USD", "MXN", dt.date(2024, 1, 8), "N/D", landed, "a", 1), ("USD", "MXN", dt.date(2024, 1, 9), "0", landed, "a", 2),
         ("USD", "MXN", dt.date(2024, 1, 10), "25", landed, "a", 3), ("EUR", "BRL", dt.date(2024, 1, 1), "5", landed, "a", 4)],
        "from_currency string, to_currency string, rate_date date, rate string, landed_at timestamp_ntz, "
        "source_file string, record_no long"))
    orders = spark.createDataFrame(
        [("k", 100, dt.date(2024, 1, 5), "MXN"), ("k", 100, dt.date(2024, 1, 9), "MXN"), ("k", 100, dt.date(2024, 1, 31), "MXN"),
         ("k", 100, dt.date(2024, 1, 4), "MXN"), ("k", 7, dt.date(2024, 1, 4), "USD"), ("k", 7, None, "USD"),
         ("l", 50, dt.date(2024, 2, 1), "BRL"), ("l", 50, dt.date(2024, 2, 1), None)],
        "customer_id string, total_amount int, order_day date, currency string")
    customers = spark.createDataFrame([("k", "Mexico"), ("l", None)], "customer_id string, country string")
    found = TL.monthly_sales_in_dollars(orders, customers, rates).collect()
    assert {tuple(r) for r in found} == {(dt.date(2024, 1, 1), "Mexico", 31.0, 4, 1), (None, "Mexico", 0.0, 0, 1),
                                         (dt.date(2024, 2, 1), None, 0.0, 0, 2)}


def test_cohort_grid(spark):
    customers = spark.createDataFrame(
        [("a", day("2024-01-20")), ("b", day("2024-01-02")), ("c", day("2024-03-01")), ("d", None), ("e", day("2022-12-31"))],
        "customer_id string, registration_date timestamp_ntz")
    orders = spark.createDataFrame(
        [("a", day("2023-12-01")), ("a", day("2024-02-01")), ("a", day("2024-02-28")), ("b", day("2024-02-03")),
         ("b", day("2024-04-01")), ("d", day("2024-05-01")), ("c", None), ("e", day("2026-01-01"))],
        "customer_id string, order_date timestamp_ntz")
    found = {(r.cohort_month.month, r.order_month.month): tuple(r)[2:] for r in
             TL.cohort_retention(customers, orders, 2023, 2025).collect()}
    assert found == {(1, 2): (1, 2, 2, 1, 0.5), (1, 3): (2, 2, 0, 0, 0.0), (1, 4): (3, 2, 1, 1, 0.5),
                     (1, 5): (4, 2, 0, 0, 0.0), (3, 4): (1, 1, 0, 0, 0.0), (3, 5): (2, 1, 0, 0, 0.0)}


def test_price_periods(spark):
    prices = [("2024-01-01", "s1", 10), ("2024-01-01", "s2", 12), ("2024-01-04", "s3", 12), ("2024-01-05", "s4", 10),
              ("2024-01-06", "s5", None), (None, "s6", 99), ("2024-01-07", "s7", 10), ("2024-01-09", "s8", 12)]
    snapshots = spark.createDataFrame(
        [("p", None, at and day(at), s, price and float(price)) for at, s, price in prices],
        "product_id string, competitor_name string, snapshot_date timestamp_ntz, snapshot_id string, "
        "competitor_price double").withColumn("competitor_price", TL.F.col("competitor_price").cast("decimal(12,2)"))
    found = [(r.valid_from.day, r.last_seen.day, r.valid_to and r.valid_to.day, int(r.competitor_price), r.days_seen,
              r.price_change and int(r.price_change))
             for r in sorted(TL.price_periods(snapshots).collect(), key=lambda r: r.valid_from)]
    assert found == [(1, 4, 5, 12, 2, None), (5, 7, 9, 10, 2, -2), (9, 9, None, 12, 1, 2)]


def test_payers_of_any_period(spark, data_dir):
    orders = timeline_jobs._load(spark, f"{data_dir}/sf0.01").orders.table.select("customer_id", "order_date")
    dated = [(r.customer_id, r.order_date.date()) for r in orders.collect() if r.order_date]
    found = timeline_jobs.active_payers_by_period(spark, f"{data_dir}/sf0.01").collect()
    days = [at for _, at in dated]
    assert len(found) == 3 * ((max(days) - min(days)).days + 1)
    by_day = {}
    for who, at in dated:
        by_day.setdefault(at, []).append(who)
    for end, length, count, estimate in found:
        payers = [who for i in range(length) for who in by_day.get(end - dt.timedelta(days=i), [])]
        exact = len(set(payers))
        assert count == len(payers) and estimate <= count
        assert abs(estimate - exact) <= max(1, -(-exact // 20))


def test_period_without_orders(spark):
    orders = spark.createDataFrame([("a", day("2022-12-30")), ("a", day("2023-01-02")), ("b", day("2023-01-12")), ("c", None)],
                                   "customer_id string, order_date timestamp_ntz")
    summaries = E.daily_payer_summaries(orders)
    found = {r.period_end.day: (r.orders, r.payers_estimate) for r in
             E.payers_by_period(summaries, [7], dt.date(2023, 1, 1), dt.date(2025, 12, 31)).collect()}
    assert found == {d: (1, 1) if d in (1, 12) or 6 <= d <= 8 else (0, 0) if d > 8 else (2, 1) for d in range(1, 13)}


def test_ticket_backlog_by_day(spark):
    tickets = spark.createDataFrame([
        (day("2022-12-30"), None), (day("2022-12-30"), day("2023-01-03T12:00:00")),  # from before the first day
        (day("2023-01-02T10:00:00"), day("2023-01-02T16:00:00")),
        (day("2023-01-03T18:00:00"), day("2023-01-01T18:00:00")),  # resolved before it was opened
        (day("2023-01-05"), None), (None, day("2023-01-04"))], "created_at timestamp_ntz, first_resolved_at timestamp_ntz")
    first, last = dt.date(2023, 1, 1), dt.date(2023, 12, 31)
    found = TL.daily_ticket_backlog(tickets, first, last).orderBy("ticket_day").collect()
    assert [(r.ticket_day.day, *r[1:]) for r in found] == [
        (1, 0, 0, 2, None), (2, 1, 1, 2, 6.0), (3, 1, 2, 1, (108 - 48) / 2), (4, 0, 0, 1, None), (5, 1, 0, 2, None)]
    assert TL.daily_ticket_backlog(tickets.limit(0), first, last).count() == 0
    assert TL.daily_ticket_backlog(tickets, dt.date(2024, 1, 1), dt.date(2024, 2, 1)).count() == 0
