"""Skewed keys give correct results and are spread across partitions, and searches read only the data they need."""

import random
import re
import shutil
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from litrank import open_corpus, prioritize, scratch_scope
from litrank.cli import discover_jobs
from litrank.corpus import loading
from litrank.model import MINED
from litrank.operators import joins
from litrank.operators.articles import extract_articles, get_latest_article_versions
from litrank.operators.indexing import join_linked_words, partition_words_by_profile
from litrank.operators.numbering import number_rows
from litrank.plans.loading import build_index
from litrank.sources import scratch
from litrank.sources.inputs import InputFolder
from tests.expected import (
    assert_matches_sql,
    create_df,
    sort_rows,
    collect_sorted,
    settings,
)
from tests.tables import (
    citation,
    make_literature_tables,
    make_citation_records,
    requests,
    write_tables,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write skewed inputs: one gene has every article, one article a third of records, and one query most requests."""
    texts = {
        pmid: f"cancer word{pmid % 50} " * (pmid % 3) + "brain"
        for pmid in range(1, 2401)
    }
    tables = make_literature_tables(
        texts, {"HOT": texts, **{f"G{i}": [7, i + 100] for i in range(12)}}
    )
    hot_citations = (citation(7, f"tumour copy{i % 400}") for i in range(1200))
    tables["citation_records"] += make_citation_records(*hot_citations, first_id=5000)
    search_requests = requests(
        *[("cancer", None, None)] * 1500, ("tumour", "G1\nHOT", None)
    )
    return write_tables(
        tmp_path_factory.mktemp("skewed"), **tables, search_requests=search_requests
    )


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def largest_partition_fraction(df):
    partition_sizes = Counter(
        df.select(spark_partition_id()).toArrow().column(0).to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize(
    "name", ["build_profiles", "build_index", "rank_articles", "gene_cocitation"]
)
def test_skewed_inputs_match_reference_sql_without_auto_broadcast(
    spark, skewed_dir, name
):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", **NO_COALESCE_CONF}
    ):
        assert_matches_sql(discover_jobs()[name](spark, skewed_dir), skewed_dir, name)


@pytest.mark.parametrize(
    "symbol", ["HOT", "G1"], ids=["many articles", "many records of one"]
)
def test_skewed_profile_is_spread_across_partitions(spark, skewed_dir, symbol):
    corpus = open_corpus(spark, skewed_dir)
    gene_links = corpus.gene_links().filter(col("symbol") == symbol)
    assert (
        largest_partition_fraction(
            partition_words_by_profile(gene_links, corpus.article_words())
        )
        < 0.25
    )


def test_version_and_link_joins_share_one_shuffle_of_words(spark, sample_dir, capsys):
    gene_links, articles = open_corpus(spark, sample_dir).links_and_words()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(join_linked_words(gene_links, articles), capsys)
    assert len(re.findall(r"\) Exchange\nInput.*words#", plan)) == 1


def test_latest_versions_of_skewed_article_are_spread_across_partitions(spark):
    versions = spark.range(400_000, numPartitions=10).select(
        when(col("id") % 10_000 == 1, col("id")).otherwise(0).alias("pmid"),
        (col("id") % 7 > 0).cast("int").alias("version"),
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        assert largest_partition_fraction(get_latest_article_versions(versions)) < 0.25


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_salted_join_spreads_hot_key_across_partitions(
    spark, monkeypatch, capsys, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "CELL_SIDE", 10)
    left = create_df(
        spark,
        "key string, a long",
        [*(("hot", a) for a in range(200)), ("left", 0), (None, 0)],
    )
    right = create_df(
        spark,
        "key string, b long",
        [*(("hot", b // 2) for b in range(100)), ("right", 0), (None, 0)],
    )

    joined = joins.salted_join(left, right, ["key"], spread_by=["a"])

    assert ("SortMergeJoin" in get_query_plan(joined, capsys)) == (broadcast_bytes < 0)
    assert collect_sorted(joined) == sort_rows(
        ("hot", a, b // 2) for a in range(200) for b in range(100)
    )
    assert largest_partition_fraction(joined) < 0.25


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_link_join_spreads_article_with_many_revisions_across_partitions(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "CELL_SIDE", 20)
    texts = [(2, "alone", 1), *((1, f"text{i}", 1) for i in range(300))]
    links = [(MINED, f"G{i}", pmid) for i in range(300) for pmid in (1, 2)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = join_linked_words(
            create_df(spark, "source string, symbol string, pmid long", links),
            create_df(spark, "pmid long, words string, copies int", texts),
        )
        assert joined.count() == 301 * 300 and largest_partition_fraction(joined) < 0.25


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = random.Random(5).sample(range(10**15), 3000)
    groups = {"hot": values[:2990], "small": values[2990:2999], "single": values[2999:]}
    df = create_df(
        spark,
        "name string, value long",
        [(name, value) for name in groups for value in groups[name]],
    )
    with settings(spark, NO_COALESCE_CONF):
        numbered = number_rows(df, ["name"], [desc("value")], "number")
    assert collect_sorted(numbered) == sort_rows(
        (name, value, number)
        for name in groups
        for number, value in enumerate(sorted(groups[name], reverse=True), 1)
    )


def test_stored_corpus_search_pushes_down_filters_and_avoids_python_udfs(
    spark, odd_corpus, capsys
):
    corpus = open_corpus(spark, corpus_dir=odd_corpus)
    plan = get_query_plan(
        corpus.lemma_postings(corpus.keywords("cancer"), [MINED]), capsys
    )
    (pushed_filters,) = [
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    ]
    assert (
        "In(term, [cancer,cancers])" in pushed_filters
        and "EqualTo(source,PubTator)" in pushed_filters
    )
    assert "Python" not in plan


def test_large_index_is_bucketed_by_term_and_search_prunes_partitions(
    spark, odd_dir, odd_corpus, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(loading, "MAX_UNBUCKETED_FILES", 4)
    monkeypatch.setattr(loading, "FILES_PER_BUCKET", 2)
    bucketed_dir = str(shutil.copytree(odd_corpus, tmp_path / "corpus"))
    assert_matches_sql(
        build_index(spark, None, corpus_dir=bucketed_dir), odd_dir, "build_index"
    )
    assert [
        len(list(bucket.glob("*.parquet"))) for bucket in tmp_path.rglob("bucket=*")
    ] == [2] * 4

    bucketed, unbucketed = (
        open_corpus(spark, corpus_dir=corpus_dir)
        for corpus_dir in (bucketed_dir, odd_corpus)
    )
    plan = get_query_plan(bucketed.lemma_postings(bucketed.keywords("cancer")), capsys)
    assert (
        re.search(r"PartitionFilters: .*bucket", plan)
        and "In(term, [cancer,cancers])" in plan
    )
    assert (
        prioritize(bucketed, "cancer heart").collect()
        == prioritize(unbucketed, "cancer heart").collect()
        != []
    )


def test_stored_article_search_pushes_down_term_filter(spark, odd_corpus, capsys):
    plan = get_query_plan(
        open_corpus(spark, corpus_dir=odd_corpus).article_words(
            "year", only=["heart", "brain"]
        ),
        capsys,
    )
    assert "In(term, [brain,heart])" in plan
    assert "Python" not in plan and "words:string" not in plan


def test_scratch_scope_cleans_up_search_tables(
    spark, odd_corpus, tmp_path, monkeypatch
):
    # Use an isolated directory that no other application writes to.
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))

    def get_scratch_tables():
        return set(tmp_path.rglob("table-*"))

    corpus = open_corpus(spark, corpus_dir=odd_corpus)
    initial_tables = get_scratch_tables()
    for keywords in ("cancer", "heart"):
        with scratch_scope(spark):
            assert (
                prioritize(corpus, keywords).collect()
                and get_scratch_tables() > initial_tables
            )
    assert get_scratch_tables() == initial_tables


def test_records_are_parsed_once_and_input_columns_are_pruned(spark, odd_dir, capsys):
    articles = extract_articles(
        InputFolder(spark, odd_dir).citation_records(), ["text", "year"]
    )
    assert (
        get_query_plan(articles.filter("year > 2000"), capsys).count(
            ") ArrowEvalPython"
        )
        == 1
    )
    assert "ReadSchema: struct<symbol:string,entrez_id:string>" in get_query_plan(
        open_corpus(spark, odd_dir).genes, capsys
    )
