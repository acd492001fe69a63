import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from centavo.operators.skew import HOT_KEY_ROWS_CONF
from centavo.session import build_session
from centavo.sources.store import Store

pytest.register_assert_rewrite("tests.compare")

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # Use a zone with daylight saving time to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    # Write fewer small files, as they dominate the runtime of tiny jobs.
    "spark.shuffle.sort.bypassMergeThreshold": "0",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
FAST_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("JAVA_TOOL_OPTIONS", FAST_JVM_OPTIONS)
    session = build_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data at its three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def split_hot_keys(spark):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    spark.conf.set(HOT_KEY_ROWS_CONF, "2")
    yield
    spark.conf.unset(HOT_KEY_ROWS_CONF)


@pytest.fixture(params=["whole keys", "split keys"])
def either_way(request):
    """Run a test with and without hot-key splitting."""
    if request.param == "split keys":
        request.getfixturevalue("split_hot_keys")


@pytest.fixture
def crash_on_commit(monkeypatch):
    """Return a context manager that makes the store in the named folder fail just before or after it commits."""
    original_commit = Store.commit

    @contextmanager
    def inject_commit_failure(folder_name: str, after: bool = False):
        def commit_or_crash(store, part, **options):
            if not store.path.endswith(f"/{folder_name}"):
                return original_commit(store, part, **options)
            if after:
                original_commit(store, part, **options)
            raise OSError("a crash made up for the test")

        with monkeypatch.context() as patch:
            patch.setattr(Store, "commit", commit_or_crash)
            yield

    return inject_commit_failure
