"""Jobs that train a model and apply it. Models are stored under `model_dir`.

20% of the examples are flagged `held_out` and excluded from training, so their predictions can be
used to evaluate the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, mode

from litrank.corpus import open_corpus
from litrank.learning.classifier import (
    is_held_out,
    fit_and_predict,
    load_classifier,
    with_probability,
)
from litrank.learning.families import (
    fit_centroids,
    get_family_labels,
    predict_nearest_family,
    build_tfidf_vectors,
)
from litrank.learning.features import (
    build_gene_features,
    build_link_features,
    build_relevance_features,
)
from litrank.learning.themes import cluster_profiles
from litrank.learning.thesaurus import RELATED_PER_LEMMA, find_related_lemmas
from litrank.learning.widening import THESAURUS_TABLE, write_derived_lexicon
from litrank.model import CURATED, FIRST_PAGE_SIZE, MINED
from litrank.operators.indexing import add_tfidf_weights
from litrank.operators.joins import build_key_table
from litrank.operators.judgements import get_max_grades, filter_judged_requests
from litrank.operators.keywords import with_lemma
from litrank.operators.numbering import top_n_per_group
from litrank.search import RequestBatch
from litrank.sources.inputs import InputFolder
from litrank.sources.layouts import GENE_DICTIONARY, MINED_ANNOTATIONS
from litrank.sources.scratch import materialize
from litrank.sources.store import TableStore, committing

RERANKER_MODEL = "gene_reranker"
LINK_CONFIDENCE_MODEL = "link_confidence"


def learn_gene_reranker(
    spark: SparkSession,
    input_dir: str,
    corpus_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a reranker on `relevance_labels` that combines curated and mined evidence into one probability.

    Returns (request_id, symbol, relevant, held_out, probability) for every graded pair. The
    train/test split is by request.
    """
    inputs = InputFolder(spark, input_dir)
    requests = inputs.table("search_requests")
    grades = materialize(get_max_grades(inputs.table("relevance_labels"), requests))
    judged_requests = filter_judged_requests(requests, grades)
    batch = RequestBatch(
        open_corpus(spark, input_dir, corpus_dir), judged_requests, all_sources=True
    )
    labels = grades.select(
        "request_id",
        "symbol",
        (col("grade") > 0).alias("relevant"),
        is_held_out("request_id").alias("held_out"),
    )
    with committing(spark, model_dir) as store:
        return fit_and_predict(
            store,
            RERANKER_MODEL,
            materialize(build_relevance_features(batch, labels)),
            "relevant",
        )


def rerank_genes(
    spark: SparkSession,
    input_dir: str,
    corpus_dir: str | None = None,
    model_dir: str | None = None,
    limit: int = FIRST_PAGE_SIZE,
) -> DataFrame:
    """Return each request's top genes according to the stored reranker, training it first if it is missing.

    The candidates are the genes from `rank_genes_batch`, but each is scored on evidence from both sources.
    Returns (request_id, place, symbol, probability).
    """
    store = TableStore(spark, model_dir)
    if store.folder(RERANKER_MODEL) is None:
        learn_gene_reranker(spark, input_dir, corpus_dir, store.root)
    model = load_classifier(TableStore(spark, store.root), RERANKER_MODEL)
    requests = InputFolder(spark, input_dir).table("search_requests")
    batch = RequestBatch(
        open_corpus(spark, input_dir, corpus_dir), requests, all_sources=True
    )
    candidates = batch.found_as_asked(batch.gene_stats())
    scored = with_probability(
        build_gene_features(batch, candidates, ["search_id", "symbol"]), model
    )
    top_genes = top_n_per_group(
        scored, ["search_id"], [desc("probability"), "symbol"], limit
    )
    return batch.per_request(
        top_genes.select("search_id", "place", "symbol", "probability")
    )


def learn_link_confidence(
    spark: SparkSession,
    input_dir: str,
    corpus_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a classifier that predicts which text-mined links curators confirm.

    Its output can be used to weight mined evidence and to suggest links for curation. Returns
    (gene_id, pmid, confirmed, held_out, probability) for the mined links between dictionary genes
    and current articles. The train/test split is by article.
    """
    corpus = open_corpus(spark, input_dir, corpus_dir)
    link_features = build_link_features(
        corpus, InputFolder(spark, input_dir).delivery(MINED_ANNOTATIONS).rows
    )
    confirmed = col("source").isNotNull().alias("confirmed")
    held_out = is_held_out("pmid").alias("held_out")
    labelled = link_features.join(corpus.links([CURATED]), ["gene_id", "pmid"], "left")
    examples = labelled.select("gene_id", "pmid", confirmed, held_out, "features")
    with committing(spark, model_dir) as store:
        return fit_and_predict(
            store, LINK_CONFIDENCE_MODEL, materialize(examples), "confirmed"
        )


def predict_gene_family(
    spark: SparkSession,
    input_dir: str,
    corpus_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each indexed gene's family from its TF-IDF vector, to impute missing dictionary values.

    Returns (symbol, family, held_out, predicted_family). A gene that shares no term with any family
    falls back to the largest family.
    """
    corpus = open_corpus(spark, input_dir, corpus_dir)
    postings = materialize(corpus.postings())
    families = get_family_labels(
        InputFolder(spark, input_dir).delivery(GENE_DICTIONARY).rows
    )
    split = corpus.genes.groupBy("symbol").agg(
        is_held_out(F.min("gene_id")).alias("held_out")
    )
    genes = materialize(
        families.join(split, "symbol").join(
            build_key_table(postings, "symbol"), "symbol", "left_semi"
        )
    )
    train_labels = genes.filter(~col("held_out")).dropna().select("symbol", "family")

    vectors = materialize(build_tfidf_vectors(postings))
    with committing(spark, model_dir) as store:
        centroids = store.replace(
            "family_centroids", fit_centroids(vectors, train_labels)
        )
        largest_family = train_labels.agg(mode("family", deterministic=True)).first()[0]
        store.properties["largest_family"] = largest_family
    predictions = genes.join(
        predict_nearest_family(vectors, centroids), "symbol", "left"
    )
    return predictions.withColumn(
        "predicted_family", coalesce("predicted_family", lit(largest_family))
    )


def cluster_gene_profiles(
    spark: SparkSession,
    input_dir: str | None,
    corpus_dir: str | None = None,
    source: str = MINED,
    n_clusters: int = 20,
) -> DataFrame:
    """Cluster the gene profiles of one source by their TF-IDF weights. Returns (symbol, cluster_id)."""
    postings = materialize(open_corpus(spark, input_dir, corpus_dir).postings([source]))
    return cluster_profiles(add_tfidf_weights(postings), n_clusters)


def learn_related_keywords(
    spark: SparkSession,
    input_dir: str | None,
    corpus_dir: str | None = None,
    model_dir: str | None = None,
    limit: int = RELATED_PER_LEMMA,
) -> DataFrame:
    """Build a thesaurus from titles and abstracts, for query expansion beyond inflected forms.

    Stores and returns (lemma, place, related, n_articles, strength); see `find_related_lemmas`.
    """
    corpus = open_corpus(spark, input_dir, corpus_dir)
    with committing(spark, model_dir) as store:
        return store.replace(
            THESAURUS_TABLE,
            find_related_lemmas(corpus.article_words(), corpus.lexicon, limit),
        )


def derive_word_forms(
    spark: SparkSession,
    input_dir: str | None,
    corpus_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Derive a lexicon of plurals and verb forms from the corpus and store it for query expansion.

    Returns (term, lemma, listed_lemma) for every term in the articles. `listed_lemma` is the lemma that an
    unexpanded search uses, based on `word_forms` if that table exists; it does not affect `lemma`.
    """
    corpus = open_corpus(spark, input_dir, corpus_dir)
    with committing(spark, model_dir) as store:
        derived_lexicon = write_derived_lexicon(store, corpus)
    return with_lemma(derived_lexicon.toDF("term", "derived"), corpus.lexicon).toDF(
        "term", "lemma", "listed_lemma"
    )
