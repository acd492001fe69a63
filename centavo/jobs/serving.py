"""The serving table: a copy of the live table bucketed by user, for history and profile lookups without a full scan."""

from pyspark.sql import DataFrame, SparkSession

from centavo.operators import users
from centavo.operators.ordering import NEWEST_FIRST
from centavo.schema import PAYMENT_SCHEMA
from centavo.sources import files
from centavo.sources.keyed import KeyedStore, BucketLayout
from centavo.sources.store import Store

USER_LAYOUT = BucketLayout("user_id", NEWEST_FIRST)


def refresh_serving_table(
    table: Store, path: str, layout: BucketLayout = USER_LAYOUT
) -> KeyedStore:
    """Sync the serving table at ``path`` with the live ``table``, creating it if needed.

    Each write is tagged with the latest source run id it includes. This makes refreshes incremental and safe to repeat
    or retry after an interruption. If the source has been edited or compacted since the last refresh, the serving
    table is fully rebuilt.
    """
    serving_table = KeyedStore.create(table.spark, path, PAYMENT_SCHEMA, layout)
    latest_run_id = table.parts[-1].run_id
    if serving_table.part_of(latest_run_id):
        return serving_table
    run_ids = [part.run_id for part in table.parts]
    num_synced = (
        run_ids.index(serving_table.parts[-1].run_id) + 1
        if serving_table.exists and serving_table.parts[-1].run_id in run_ids
        else 0
    )
    if num_synced and not any(part.is_rewrite for part in table.parts[num_synced:]):
        serving_table.commit(
            serving_table.write_copy(
                table.read(table.parts[num_synced:]), latest_run_id
            )
        )
    else:
        serving_table.commit(
            serving_table.write_copy(table.read(), latest_run_id), replace=True
        )
    return serving_table


def open_serving_table(spark: SparkSession, path: str) -> KeyedStore:
    """Open the serving table as of its last refresh."""
    files.require_path(spark, path, "copy by user")
    return KeyedStore(spark, path, PAYMENT_SCHEMA)


def history_page(copy: KeyedStore, user_id: int, **page_options) -> DataFrame:
    """Return one page of a user's payment history. ``page_options`` are passed to ``users.history_page``."""
    return users.history_page(copy.read_keys([user_id]), user_id, **page_options)


def get_user_profile(copy: KeyedStore, user_id: int) -> DataFrame:
    """Return ``user_stats`` for one user, or an empty DataFrame if the user has no payments."""
    return users.user_stats(copy.read_keys([user_id]))
