import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import length

from gridtally.llm.exact_dedup import DedupIndex, drop_exact_duplicates
from gridtally.llm.queries import exact_duplicates
from gridtally.llm.sql import EXACT_DUPLICATES_SQL
from gridtally.operators import joins
from tests.llm.samples import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, to_tuples

DECISION_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]
SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
TEXTS = [
    *EDGE_CASE_TEXTS,
    "Two  words",
    "Twowords\n\n",
    "two words",
    "a b",
    "ab",
    "é a",
    "éa ",
    "ba",
]


def write_documents(directory, name, ids, texts):
    directory.mkdir(exist_ok=True)
    pq.write_table(
        pa.table([list(ids), texts], schema=SCHEMA), directory / f"{name}.parquet"
    )


def run_reference_sql(path):
    with duckdb.connect() as connection:
        connection.read_parquet(str(path)).create_view("documents")
        return connection.sql(EXACT_DUPLICATES_SQL).to_arrow_table()


def test_sample_documents_match_reference_sql(spark, medium_dir):
    expected = run_reference_sql(f"{medium_dir}/documents.parquet")
    result_df = exact_duplicates(spark, medium_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def test_state_persists_across_runs_and_later_longer_duplicate_is_kept(spark, tmp_path):
    source_dir = tmp_path / "landing folder"
    write_documents(source_dir, "first", range(len(TEXTS)), TEXTS)
    first_run_df = (
        DedupIndex(spark, str(source_dir), f"{tmp_path}/index").update().decisions()
    )
    assert_same_rows(
        first_run_df.select(DECISION_COLUMNS),
        run_reference_sql(source_dir / "*").select(DECISION_COLUMNS),
    )

    write_documents(
        source_dir, "second", [50, 51, None], ["T w o w o r d s", "x", "ba"]
    )
    write_documents(source_dir, "third", [60, 60], ["repeated row"] * 2)
    second_run_df = (
        DedupIndex(spark, str(source_dir), f"{tmp_path}/index")
        .update(files_per_batch=1)
        .decisions()
    )
    assert_same_rows(
        second_run_df.select(DECISION_COLUMNS),
        run_reference_sql(source_dir / "*").select(DECISION_COLUMNS),
    )
    assert (4, 50, 4, False) in to_tuples(second_run_df.select(DECISION_COLUMNS))
    assert "RocksDB" in (tmp_path / "index/state/offsets/1").read_text()


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, tmp_path, monkeypatch):
    def weak_hash(content):
        return (length(content) % 3).cast("string").cast("binary")

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    write_documents(tmp_path / "in", "all", range(len(TEXTS)), TEXTS)
    decisions_df = (
        DedupIndex(spark, f"{tmp_path}/in", f"{tmp_path}/index", weak_hash)
        .update()
        .decisions()
    )
    assert_same_rows(
        decisions_df.select(DECISION_COLUMNS),
        run_reference_sql(tmp_path / "in/*").select(DECISION_COLUMNS),
    )


def test_deduplication_preserves_columns_and_keeps_one_of_identical_rows(spark):
    docs_df = documents(
        spark, ["a b", "a  b", None, "", "c", "c"], ids=[1, 2, 3, 4, 5, 5]
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df, docs_df.filter("doc_id IN (2, 3, 5)").distinct())


def test_handles_empty_input(spark, tmp_path):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
    (tmp_path / "in").mkdir()
    assert (
        DedupIndex(spark, f"{tmp_path}/in", f"{tmp_path}/index")
        .update()
        .decisions()
        .isEmpty()
    )
