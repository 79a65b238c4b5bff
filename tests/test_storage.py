"""Tests for intermediate result storage and session configuration handling."""

import time
from fractions import Fraction
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallylake.operators.components import connected_components
from tallylake.operators.itemsets import frequent_itemsets
from tallylake.session import run_concurrently, session_defaults
from tallylake.sources.lake import read_gold, write_by_edition
from tallylake.sources.storage import Folder, materialize, get_shared_folder
from tests.support import make_df, rows_of


@pytest.fixture(scope="module")
def spark_settings(tmp_path_factory):
    return {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}


def test_materialize_writes_to_shared_folder(spark, spark_settings):
    df = materialize(spark.range(3), "numbers")
    assert rows_of(df) == [(0,), (1,), (2,)]
    assert get_shared_folder(spark).path == spark_settings["spark.checkpoint.dir"]
    assert all(
        get_shared_folder(spark).holds(Folder(spark, path)) for path in df.inputFiles()
    )


def test_session_defaults_preserve_explicit_config_and_reset_on_error(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    with pytest.raises(KeyError), session_defaults(
        spark, {configured_key: "99", unset_key: "2"}
    ):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("4", "2")
        raise KeyError
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "4",
        None,
    )


def test_write_succeeds_when_concurrent_write_finishes_first(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    df = session.range(0, 9, 1, 1).selectExpr(
        "string(id) AS id", "string(2023 + id % 2) AS ano_pesquisa"
    )
    sleep_udf = F.udf(lambda seconds: time.sleep(seconds) is None, "boolean")
    tables = {
        "quick": df.filter(sleep_udf(F.lit(0.1))),
        "slow": df.filter(sleep_udf(F.lit(0.4))).repartition("id"),
    }

    def write_and_count(name):
        time.sleep(0.3 * (name == "slow"))
        write_by_edition(tables[name], str(tmp_path / name))
        return read_gold(session, str(tmp_path / name)).count()

    assert run_concurrently(session, write_and_count, tables) == [9, 9]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_folder_does_not_contain_sibling_with_same_prefix(spark, tmp_path: Path):
    gold_folder = Folder(spark, str(tmp_path / "gold"))
    assert gold_folder.holds(gold_folder) and gold_folder.holds(
        Folder(spark, f"file://{tmp_path}/gold/reports/")
    )
    assert not gold_folder.holds(Folder(spark, str(tmp_path / "gold_reports")))


def test_move_to_resumes_interrupted_move(spark, tmp_path):
    for name in ("source/copied", "source/left", "target/copied", "target/moved"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("rows")
    root = Folder(spark, str(tmp_path))
    (root / "source").move_to(root / "target")
    assert (root / "target").names() == ["copied", "left", "moved"]


def test_iterative_operators_clean_up_superseded_tables(spark):
    existing_names = set(get_shared_folder(spark).names())
    components_df = connected_components(
        spark.range(1_000).selectExpr("id AS a", "id + 1 AS b"), batch_edges=200
    )
    baskets_df = make_df(
        spark, "items array<string>, total bigint", [(list("abcd"), 1)]
    )
    assert (
        frequent_itemsets(baskets_df, 1, Fraction(1, 2), subsets_per_basket=1).count()
        == 15
    )
    assert components_df.select("component").distinct().count() == 1
    table_prefixes = {
        name.rpartition("-")[0]
        for name in set(get_shared_folder(spark).names()) - existing_names
    }
    assert table_prefixes == {"renaming", "frequent-sets", "open-sets"}
    assert (
        sum(name.startswith("open-sets") for name in get_shared_folder(spark).names())
        == 1
    )
