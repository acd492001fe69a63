"""Batch lookups that process a table of read requests in one run. Each request is identified by its ``lookup_id``."""

from datetime import timedelta

from pyspark.sql import DataFrame

from centavo.functions.sql import with_pushdown_barrier, aliased_columns
from centavo.functions.times import parse_bound, time_bucket
from centavo.operators.ordering import MAX_PAGE_SIZE, NEWEST_FIRST, running_count
from centavo.operators.skew import salted_join, prefilter_by_keys, spread_join
from centavo.operators.users import DEFAULT_PAGE_SIZE, HISTORY_FIELDS, user_stats
from centavo.schema import FIELDS, KEY
from centavo.sources.workspace import materialize

# Number of rows per block when fetching a user's ranked payments.
_BLOCK_ROWS = 32
# Time bucket widths for range joins, from one second to about a thousand years.
_SLOT_SECONDS = tuple(32**power for power in range(8))
_RANGE_FIELDS = (
    "transaction_id",
    "user_id",
    "timestamp",
    "amount",
    "category",
    "status",
)


def find_transactions(payments: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up the payment for each requested ``transaction_id``; ``found`` is false for an unknown or null id."""
    lookup_keys = requests.select("lookup_id", KEY)
    candidates = prefilter_by_keys(payments, lookup_keys, KEY).selectExpr(
        *FIELDS, "true AS stored"
    )
    return spread_join(lookup_keys, candidates, [KEY], "left").selectExpr(
        "lookup_id", "stored IS NOT NULL AS found", *FIELDS
    )


def find_users(payments: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the request count for each requested ``user_id`` and whether that user has any payments."""
    request_counts = (
        requests.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*aliased_columns(requests="count(*)"))
    )
    known_users = (
        prefilter_by_keys(payments, requests, "user_id")
        .selectExpr("user_id", "true AS known")
        .distinct()
    )
    return request_counts.join(known_users, "user_id", "left").selectExpr(
        "user_id", "requests", "known IS NOT NULL AS user_exists"
    )


def find_user_stats(payments: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up each requested user's profile, with the outcome 'ok', 'not_found' or 'invalid' (null ``user_id``)."""
    lookup_keys = requests.select("lookup_id", "user_id")
    profiles = user_stats(prefilter_by_keys(payments, lookup_keys, "user_id"))
    outcome = "CASE WHEN user_id IS NULL THEN 'invalid' WHEN transaction_count IS NULL THEN 'not_found' ELSE 'ok' END"
    results = spread_join(lookup_keys, profiles, ["user_id"], "left")
    return results.selectExpr("lookup_id", f"{outcome} AS outcome", *profiles.columns)


def find_ranges(payments: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the payments for each request's ``user_id`` from ``date_from`` to ``date_to``, both inclusive.

    A date without a time means midnight. A request with a missing, malformed or reversed range returns no rows.

    Joining on the user alone would pair every request for a high-volume user with all of that user's payments. Instead,
    time is bucketed at several widths, each request uses the widest buckets that are no longer than its range, and the
    bucket is added to the join key. Each request then joins to payments spanning at most three times its range. Buckets
    with many payments or many requests are salted across tasks.
    """
    valid_requests = _with_date_bounds(requests).filter(
        "user_id IS NOT NULL AND earliest <= latest"
    )
    start_second, end_second, payment_second = (
        time_bucket(column, timedelta(seconds=1))
        for column in ("earliest", "latest", "timestamp")
    )

    candidate_widths = ", ".join(
        f"if({width} <= {end_second} - {start_second}, {width}L, 1)"
        for width in _SLOT_SECONDS
    )
    bucketed_requests = valid_requests.selectExpr(
        "lookup_id",
        "user_id",
        "earliest",
        "latest",
        f"greatest({candidate_widths}) AS width",
    ).selectExpr(
        "*",
        f"explode(sequence({start_second} div width, {end_second} div width)) AS slot",
    )
    widths = [
        f"{width}L"
        for (width,) in bucketed_requests.select("width").distinct().collect()
    ] or ["1L"]
    bucketed_payments = (
        prefilter_by_keys(payments, valid_requests, "user_id")
        .selectExpr(*_RANGE_FIELDS, f"{payment_second} AS second")
        .selectExpr("*", f"explode(array({', '.join(widths)})) AS width")
        .selectExpr("* EXCEPT (second)", "second div width AS slot")
    )
    join_keys = ["user_id", "width", "slot"]
    matched = salted_join(
        bucketed_requests,
        prefilter_by_keys(bucketed_payments, bucketed_requests, *join_keys),
        join_keys,
    )
    return matched.filter("timestamp >= earliest AND timestamp <= latest").select(
        "lookup_id", *_RANGE_FIELDS
    )


def find_history_pages(payments: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one page of a user's history per request, newest first. Pagination and both dates are optional.

    ``outcome`` is 'invalid' for out-of-range pagination, a missing user or a malformed date, 'not_found' for a user
    with no payments, and otherwise 'ok' with the page in ``payments``, which is empty past the last page. Identical
    queries are deduplicated and evaluated once.
    """
    defaults = {
        "page": 1,
        "page_size": DEFAULT_PAGE_SIZE,
        "date_from": "",
        "date_to": "",
    }
    is_valid = f"""user_id IS NOT NULL AND page >= 1 AND page_size BETWEEN 1 AND {MAX_PAGE_SIZE}
        AND (earliest IS NOT NULL OR date_from = '') AND (latest IS NOT NULL OR date_to = '')"""
    query_key = (
        f"if({is_valid}, struct(user_id, page, page_size, earliest, latest), NULL)"
    )
    keyed_requests = (
        _with_date_bounds(requests)
        .fillna(defaults)
        .selectExpr("lookup_id", with_pushdown_barrier(question=query_key))
    )
    pages = _fetch_pages(
        payments, keyed_requests.select("question").dropna().distinct()
    )
    return spread_join(keyed_requests, pages, ["question"], "left").selectExpr(
        "lookup_id", "coalesce(outcome, 'invalid') AS outcome", "payments"
    )


def _with_date_bounds(requests: DataFrame) -> DataFrame:
    return requests.selectExpr(
        "*",
        f"{parse_bound('date_from')} AS earliest",
        f"{parse_bound('date_to')} AS latest",
    )


def _fetch_pages(payments: DataFrame, queries: DataFrame) -> DataFrame:
    """Return the ``outcome`` and ``payments`` for each distinct, valid query in the ``question`` column."""
    ranked_payments, query_offsets = _rank_payments_and_requests(payments, queries)
    # Joining by block limits over-fetching to fewer than two blocks of rows per page.
    query_blocks = query_offsets.selectExpr(
        "question",
        "question.user_id",
        "if(user_rows > 0, 'ok', 'not_found') AS outcome",
        "newer_rows + (question.page - 1L) * question.page_size + 1 AS first_row",
        "newer_rows + bigint(question.page) * question.page_size AS last_row",
    ).selectExpr(
        "*",
        f"explode(sequence(first_row div {_BLOCK_ROWS}, last_row div {_BLOCK_ROWS})) AS block",
    )
    # Collect each block into one row so that queries for a hot block can be spread over tasks like any other lookup.
    block_key = ["user_id", "block"]
    entry = f"struct(row_no, struct({', '.join(HISTORY_FIELDS)}) AS payment)"
    payment_blocks = (
        ranked_payments.selectExpr("*", f"row_no div {_BLOCK_ROWS} AS block")
        .join(query_blocks.select(*block_key).distinct(), block_key, "left_semi")
        .groupBy(*block_key)
        .agg(*aliased_columns(entries=f"collect_list({entry})"))
    )
    is_on_page = """entry.row_no BETWEEN first_row AND last_row
        AND (entry.payment.timestamp < question.earliest) IS NOT TRUE"""
    page = f"sort_array(flatten(collect_list(filter(entries, entry -> {is_on_page})))).payment"
    return (
        spread_join(query_blocks, payment_blocks, block_key, "left")
        .groupBy("question", "outcome")
        .agg(*aliased_columns(payments=f"if(outcome = 'ok', {page}, NULL)"))
    )


def _rank_payments_and_requests(
    payments: DataFrame, queries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rank each user's payments newest first, and find the offset at which each query's date range starts.

    Each query is sorted among its user's payments as a zero-weight marker row, just before those at its ``latest`` time
    (or first, if ``latest`` is null). The running count at the marker is the number of newer payments, so a history
    is processed once regardless of how many queries reference it.

    Returns the payments with their ``row_no``, and the queries with ``newer_rows`` and ``user_rows``.
    """
    markers = queries.selectExpr(
        "question.user_id", "question.latest AS timestamp", "question"
    )
    history = prefilter_by_keys(payments, markers, "user_id").select(
        "user_id", *HISTORY_FIELDS
    )
    merged = running_count(
        history.unionByName(markers, allowMissingColumns=True),
        ["user_id"],
        [*NEWEST_FIRST, "question"],
        weight="int(question IS NULL)",
    )
    merged = materialize(merged, "numbered-histories")
    ranked_payments = merged.filter("question IS NULL").selectExpr(
        "user_id", "rows_through AS row_no", *HISTORY_FIELDS
    )
    query_offsets = merged.filter("question IS NOT NULL")
    return ranked_payments, query_offsets.selectExpr(
        "question", "rows_through AS newer_rows", "group_rows AS user_rows"
    )
