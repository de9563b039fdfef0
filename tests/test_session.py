from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from hearthbook.session import (
    REQUIRED_SETTINGS,
    run_concurrently,
    materialise,
    own_scratch,
    prepare_session,
    get_shared_dir,
    tidy,
)


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_tables_are_written_to_shared_dir(spark):
    assert get_first_input_file(materialise(spark.range(3))).is_relative_to(
        urlparse(get_shared_dir(spark)).path
    )


def test_cluster_requires_shared_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_scope_removes_only_its_own_tables(spark):
    before_path = get_first_input_file(materialise(spark.range(3)))
    with own_scratch(spark):
        [scoped_path] = run_concurrently(
            spark, lambda: get_first_input_file(materialise(spark.range(3)))
        )
        assert scoped_path.exists()
    after_path = get_first_input_file(materialise(spark.range(3)))
    assert (before_path.exists(), scoped_path.exists(), after_path.exists()) == (
        True,
        False,
        True,
    )


def test_run_concurrently_waits_for_other_actions_before_raising(spark):
    row_counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: row_counts.append(spark.range(4).count())
        )
    assert row_counts == [4]


def test_concurrent_jobs_leave_session_config_unchanged(spark):
    original_conf = spark.conf.getAll
    job = tidy(lambda session: materialise(session.range(3)))
    run_concurrently(spark, *[lambda: job(spark)] * 4)
    assert spark.conf.getAll == original_conf


def test_prepare_session_sets_only_missing_config(spark, configure):
    batch_bytes_setting, duplicate_keys_setting = REQUIRED_SETTINGS
    configure({batch_bytes_setting: "1000"})
    spark.conf.unset(duplicate_keys_setting)
    prepare_session(spark)
    assert (
        spark.conf.get(batch_bytes_setting),
        spark.conf.get(duplicate_keys_setting),
    ) == ("1000", "true")
