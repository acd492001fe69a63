"""Profiles and payment histories computed for all users. For a single user, filter the payments first."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from centavo.functions import money
from centavo.functions.sql import literal, aliased_columns, is_in
from centavo.operators.ordering import NEWEST_FIRST, check_page_size, paginate
from centavo.operators.reports import lookback_cutoff
from centavo.operators.skew import prefilter_by_keys, top_per_key
from centavo.schema import CATEGORIES, COUNTRIES
from centavo.sources.workspace import materialize

DEFAULT_PAGE_SIZE = 20

# Payment columns included in a user's history.
HISTORY_FIELDS = (
    "transaction_id",
    "timestamp",
    "amount",
    "category",
    "status",
    "merchant_id",
)

_MODE_COLUMNS = {
    "category": ("top_category", sorted(CATEGORIES)),
    "country_code": ("top_country", sorted(COUNTRIES)),
}


def activity_spans(payments: DataFrame) -> DataFrame:
    """Return each user's payment count and first and last payment timestamps."""
    aggs = aliased_columns(
        tx_count="count(*)", first_ts="min(timestamp)", last_ts="max(timestamp)"
    )
    return payments.groupBy("user_id").agg(*aggs)


def most_active_user(payments: DataFrame) -> DataFrame:
    """Return load test inputs: the most active user's activity span, a 30-day lookback cutoff and a transaction id."""
    top_user_df = activity_spans(payments).selectExpr(
        "min(struct(-tx_count, struct(*) AS span)).span AS span",
        "max(last_ts) - INTERVAL 30 DAYS AS month_ago",
    )
    sample_id = payments.select("transaction_id").limit(1).scalar()
    return top_user_df.filter("span IS NOT NULL").select(
        "span.*", "month_ago", sample_id.alias("sample_transaction_id")
    )


def user_stats(payments: DataFrame) -> DataFrame:
    """Return each user's total amount, payment count, and most frequent category and country.

    Each known value has its own counter, which keeps the query on hash aggregation and whole-stage codegen. The few
    rows with unknown values are counted separately and the two modes are compared. Ties are broken alphabetically.
    """
    encoded_cols, count_aggs, mode_exprs = [], {}, []
    for field, (alias, known_values) in _MODE_COLUMNS.items():
        values_array = f"array({', '.join(map(literal, known_values))})"
        encoded_cols.append(f"array_position({values_array}, {field}) AS {field}")
        counters = (
            f"count(if({field} = {code}, 1, NULL))"
            for code in range(1, len(known_values) + 1)
        )
        count_aggs[field] = f"array({', '.join(counters)})"
        top_value = f"{values_array}[array_position({field}, array_max({field})) - 1]"
        known_mode = f"if(array_max({field}) > 0, struct(-array_max({field}) AS rank, {top_value} AS name), NULL)"
        mode_exprs.append(f"least({known_mode}, other_{field}).name AS {alias}")
    stats = payments.selectExpr("user_id", "amount", *encoded_cols).groupBy("user_id")
    stats = stats.agg(
        *aliased_columns(
            total_amount=money.total(), transaction_count="count(*)", **count_aggs
        )
    )
    joined_df = stats.join(_top_unknown_values(payments), "user_id", "left")
    return joined_df.selectExpr(
        "user_id", "total_amount", "transaction_count", *mode_exprs
    )


def _top_unknown_values(payments: DataFrame) -> DataFrame:
    """Return the most frequent unknown category and country for each user who has unknown values."""
    is_unknown = {
        field: f"NOT {is_in(field, known_values)}"
        for field, (_, known_values) in _MODE_COLUMNS.items()
    }
    stack_args = ", ".join(
        f"'{field}', if({condition}, {field}, NULL)"
        for field, condition in is_unknown.items()
    )
    mode_aggs = {
        f"other_{field}": f"min(struct(rank, name)) FILTER (WHERE field = '{field}')"
        for field in _MODE_COLUMNS
    }
    return (
        payments.filter(" OR ".join(is_unknown.values()))
        .selectExpr(
            "user_id", f"stack({len(is_unknown)}, {stack_args}) AS (field, name)"
        )
        .filter("name IS NOT NULL")
        .groupBy("user_id", "field", "name")
        .agg(*aliased_columns(rank="-count(*)"))
        .groupBy("user_id")
        .agg(*aliased_columns(**mode_aggs))
    )


def latest_payments(payments: DataFrame, count: int = 20) -> DataFrame:
    """Return each user's latest ``count`` payments, ranked newest first."""
    latest_df = top_per_key(
        payments, ["user_id"], ["timestamp DESC", "transaction_id"], count
    )
    return latest_df.select(
        "user_id",
        "position",
        "transaction_id",
        "timestamp",
        "amount",
        "category",
        "status",
    )


def enrich_users(payments: DataFrame, users: DataFrame, latest: int = 20) -> DataFrame:
    """Enrich distinct ``users`` with their ``user_stats`` and ``latest_ids``, the ids of their latest payments.

    Users with no payments get a count of 0 and an empty id array. Payments are scanned once and prefiltered by user id.
    """
    filtered_df = materialize(
        prefilter_by_keys(payments, users, "user_id").drop("merchant_id"), "dossiers"
    )
    sorted_ids = (
        "sort_array(collect_list(struct(position, transaction_id))).transaction_id"
    )
    latest_ids_df = (
        latest_payments(filtered_df, latest)
        .groupBy("user_id")
        .agg(*aliased_columns(latest_ids=sorted_ids))
    )
    enriched_df = users.join(
        user_stats(filtered_df).join(latest_ids_df, "user_id"), "user_id", "left"
    )
    return enriched_df.fillna(0, "transaction_count").withColumn(
        "latest_ids", expr("coalesce(latest_ids, array())")
    )


def spend_since(payments: DataFrame, since: datetime | None = None) -> DataFrame:
    """Return each user's total amount and payment count from ``since`` onward (default: the last 30 days of data)."""
    cutoff = lookback_cutoff(payments, 30) if since is None else expr(literal(since))
    recent_df = payments.filter(col("timestamp") >= cutoff)
    return recent_df.groupBy("user_id").agg(
        *aliased_columns(total_amount=money.total(), tx_count="count(*)")
    )


def active_users_by_country(payments: DataFrame, more_than: int = 2) -> DataFrame:
    """Return the (country, user) pairs with more than ``more_than`` payments."""
    counts_df = payments.groupBy("country_code", "user_id").agg(
        *aliased_columns(tx_count="count(*)")
    )
    return counts_df.filter(f"tx_count > {more_than:d}")


def history_pages(payments: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Return every payment with its page and position in the user's history, paginated newest first."""
    pages_df = paginate(payments, ["user_id"], NEWEST_FIRST, page_size)
    return pages_df.select(
        "transaction_id",
        "user_id",
        "page",
        "position",
        "total_count",
        *HISTORY_FIELDS[1:],
    )


def history_page(
    payments: DataFrame,
    user_id: int,
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
    earliest: datetime | None = None,
    latest: datetime | None = None,
    after: tuple[datetime, str] | None = None,
) -> DataFrame:
    """Return one page of a user's history within optional, inclusive time bounds. Pages past the end are empty.

    Offset pagination has to skip all preceding rows. For a long history, use keyset pagination instead: request the
    first page with ``after`` set to the timestamp and id of the last payment seen. For bulk requests, see
    ``lookups.find_history_pages``.
    """
    check_page_size(page_size)
    if page < 1:
        raise ValueError(f"pages count from 1, got {page}")
    conditions = [f"user_id = {user_id:d}"]
    if earliest:
        conditions.append(f"timestamp >= {literal(earliest)}")
    if latest:
        conditions.append(f"timestamp <= {literal(latest)}")
    if after:
        last_time, last_id = map(literal, after)
        conditions.append(
            f"timestamp <= {last_time} AND (timestamp < {last_time} OR transaction_id > {last_id})"
        )
    history_df = payments.filter(" AND ".join(conditions)).select(*HISTORY_FIELDS)
    return (
        history_df.orderBy(desc("timestamp"), "transaction_id")
        .offset((page - 1) * page_size)
        .limit(page_size)
    )
