"""Tests that scratch directories are kept while their results are needed and cleanup removes nothing else."""

from __future__ import annotations

import pytest
from streetdues.session import run_concurrently
from streetdues.sources.scratch import (
    new_scratch_path,
    releasing_shuffles,
    releasing_work,
    materialize_to_parquet,
    materialize_with_cleanup,
)


def test_scope_cleans_up_only_its_own_scratch_dirs(spark, new_scratch):
    before_df = materialize_to_parquet(spark.range(3))
    with releasing_work():
        result_path = new_scratch_path(spark, "result")
        materialize_to_parquet(before_df).write.parquet(result_path)
        run_concurrently(
            spark,
            lambda: materialize_to_parquet(before_df),
            lambda: materialize_to_parquet(before_df),
        )
        assert len(new_scratch()) == 5
    after_df = materialize_to_parquet(before_df)
    assert len(new_scratch()) == 3
    assert (
        before_df.count()
        == after_df.count()
        == spark.read.parquet(result_path).count()
        == 3
    )


def test_scope_cleans_up_scratch_dirs_on_failure(spark, new_scratch):
    with pytest.raises(OSError, match="on purpose"), releasing_work():
        materialize_to_parquet(spark.range(3))
        raise OSError("on purpose")
    assert not new_scratch()


def test_result_outlives_intermediates_but_not_enclosing_scope(spark, new_scratch):
    with releasing_work():
        result_df = materialize_with_cleanup(
            spark,
            lambda: materialize_to_parquet(
                materialize_to_parquet(spark.range(5))
            ).filter("id > 1"),
        )
        assert (result_df.count(), len(new_scratch())) == (3, 1)
    assert not new_scratch()


@pytest.mark.parametrize("chosen", [None, "false", "true"])
def test_shuffle_cleanup_preserves_session_config(spark, settings, chosen):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    settings({key: chosen} if chosen else {})
    with pytest.raises(OSError, match="on purpose"), releasing_shuffles(spark):
        assert spark.conf.get(key) == (chosen or "true")
        raise OSError("on purpose")
    assert spark.conf.get(key, None) == chosen
