import pytest
from pyspark.sql import functions as F

from clickworth import SettingsError
from tests.comparing import to_sorted_rows


@pytest.fixture
def counts(spark):
    return lambda *rows: spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS t(part, amount)"
    )


def test_writes_are_visible_to_other_readers_only_after_commit(open_store, counts):
    store = open_store()
    store.replace("a", counts((1, 1)))
    store.append("b", counts((1, 2)), "part")
    store.notes["step"] = 1
    assert to_sorted_rows(store.read("b")) == [(1, 2)]
    with pytest.raises(LookupError):
        open_store().read("a")
    store.commit()
    reopened = open_store()
    assert [to_sorted_rows(reopened.read(table)) for table in "ab"] == [
        [(1, 1)],
        [(1, 2)],
    ]
    assert reopened.notes == {"step": 1}


def test_replace_partitions_does_not_rewrite_other_partitions(open_store, counts):
    store = open_store()
    store.replace_partitions("t", counts((1, 1), (2, 2), (3, 3)), "part")
    original_files = store.read("t", [1]).inputFiles()
    assert store.replace_partitions(
        "t", counts((2, 20), (4, 40)), "part", clear=[3]
    ) == ["2", "4"]
    assert to_sorted_rows(store.read("t")) == [(1, 1), (2, 20), (4, 40)]
    assert store.read("t", [1]).inputFiles() == original_files
    assert store.unused_folders() == []
    store.commit()
    assert [folder.rpartition("/")[2] for folder in store.unused_folders()] == [
        "part=2",
        "part=3",
    ]


def test_upsert_merges_existing_and_new_rows(open_store, counts):
    def get_max_amounts(df):
        return df.groupBy("part").agg(F.max("amount").alias("amount"))

    store = open_store()
    for batch_df in (counts((1, 1), (2, 2)), counts((2, 5), (2, 1), (3, 3))):
        rewritten_partitions = store.upsert("t", batch_df, "part", get_max_amounts)
    assert rewritten_partitions == ["2", "3"]
    assert to_sorted_rows(store.read("t")) == [(1, 1), (2, 5), (3, 3)]


def test_only_large_partitions_are_split_across_write_tasks(
    spark, open_store, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    store = open_store()
    store.append(
        "t",
        spark.range(200_000, numPartitions=8).selectExpr(
            "int(id % 1000 = 0) AS part", "id"
        ),
        "part",
    )
    assert len(store.read("t", [0]).inputFiles()) > 3
    assert len(store.read("t", [1]).inputFiles()) == 1


def test_repeated_appends_are_compacted_and_commit_files_stay_small(
    open_store, counts, tmp_path
):
    batches = [[(1, i), *[(2, i)] * (i % 10 == 0)] for i in range(50)]
    for batch in batches:
        store = open_store()
        store.append("t", counts(*batch), "part")
        store.commit()
    assert to_sorted_rows(store.read("t")) == sorted(
        row for batch in batches for row in batch
    )
    assert [len(store.read("t", [partition]).inputFiles()) for partition in (1, 2)] == [
        5,
        2,
    ]
    assert (
        max(
            path.stat().st_size
            for path in (tmp_path / "store" / "_commits").glob("*.json")
        )
        < 1000
    )


def test_empty_table_preserves_schema(open_store, counts):
    store = open_store()
    store.append("t", counts((1, 1)).limit(0), "part")
    store.commit()
    assert open_store().read("t").dtypes == [("part", "int"), ("amount", "int")]


def test_second_concurrent_writer_fails_to_commit(open_store, counts):
    first_writer = open_store()
    second_writer = open_store()
    first_writer.replace("t", counts((1, 1)))
    second_writer.replace("t", counts((2, 2)))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()
    assert to_sorted_rows(open_store().read("t")) == [(1, 1)]
    assert len(open_store().unused_folders()) == 1


def test_changing_pinned_settings_raises(open_store):
    store = open_store()
    store.pin_settings({"min_clicks": 5, "brand_terms": ["acme"]})
    store.commit()
    open_store().pin_settings({"min_clicks": 5, "brand_terms": ["acme"]})
    with pytest.raises(SettingsError, match="min_clicks"):
        open_store().pin_settings({"min_clicks": 6, "brand_terms": ["acme"]})
