"""Word pair counts are exact regardless of how articles are split into chunks and pairs into buckets."""

import math
import random
from collections import Counter

import pytest

from litrank.learning import word_pairs
from litrank.learning.thesaurus import COOCCURRENCE_WINDOW, find_related_lemmas
from tests.expected import create_df, collect_sorted


def test_pair_counts_match_reference_with_small_chunks_and_buckets(spark, monkeypatch):
    for name, size in {
        "WORDS_PER_CHUNK": 50,
        "PAIRS_PER_BUCKET": 100,
        "COUNTS_PER_FOLD": 5,
    }.items():
        monkeypatch.setattr(word_pairs, name, size)
    rng = random.Random(3)
    vocabulary = ["mice", "mouse", *(f"word{i}" for i in range(25))]
    texts = [rng.choices(vocabulary, k=pmid % 20) for pmid in range(60)]
    rows = [(pmid, " ".join(words), len(words)) for pmid, words in enumerate(texts)]
    articles = create_df(
        spark, "pmid long, words string, dl int", [*rows, rows[19], (99, None, None)]
    )
    expected = Counter()
    for words in texts:
        lemmas = [word.replace("mice", "mouse") for word in words]
        expected.update(
            {
                tuple(sorted(pair))
                for distance in (1, 2, 3)
                for pair in zip(lemmas, lemmas[distance:])
            }
        )

    corpus = word_pairs.EncodedCorpus(
        articles, create_df(spark, "term string, lemma string", [("mice", "mouse")])
    )
    pairs = corpus.count_pairs([1, 2, 3], min_articles=2)

    lemma_by_id = dict(collect_sorted(corpus.lemmas.select("id", "lemma")))
    actual = {
        (lemma_by_id[a], lemma_by_id[b]): count for a, b, count in collect_sorted(pairs)
    }
    assert actual == {pair: count for pair, count in expected.items() if count >= 2}
    assert (corpus.n_words, corpus.n_articles) == (570, 57)
    assert pairs.rdd.getNumPartitions() == 18


def random_texts(spark, n_texts, n_words):
    """Return random token lists, the corresponding articles DataFrame, and an empty lexicon."""
    rng = random.Random(5)
    vocabulary = [f"word{i}" for i in range(60)]
    texts = [rng.choices(vocabulary, k=n_words) for _ in range(n_texts)]
    rows = [(pmid, " ".join(words), n_words) for pmid, words in enumerate(texts)]
    return (
        texts,
        create_df(spark, "pmid long, words string, dl int", rows),
        create_df(spark, "term string, lemma string", []),
    )


def test_only_top_pairs_of_each_bucket_are_emitted(spark):
    corpus = word_pairs.EncodedCorpus(*random_texts(spark, 200, 40)[1:])
    top_pairs = corpus.leading_pairs(
        [1, 2, 3], 2, lambda count, tf, _, other_tf, __: count / tf / other_tf, 1, 0.0
    )
    assert top_pairs.select("id").distinct().count() == 60
    assert top_pairs.count() < corpus.count_pairs([1, 2, 3], 2).count() / 5


def test_bucketed_scoring_matches_reference_thesaurus_including_ties(
    spark, monkeypatch
):
    monkeypatch.setattr(word_pairs, "WORDS_PER_CHUNK", 50)
    texts, articles, lexicon = random_texts(spark, 120, 6)
    term_freq, doc_freq = (
        Counter(word for words in texts for word in container(words))
        for container in (list, set)
    )
    pair_counts = Counter()
    scored_pairs = {word: [] for word in term_freq}
    for words in texts:
        pair_counts.update(
            {(word, other) for word in words for other in words if word != other}
        )
    for (word, other), count in pair_counts.items():
        expected_docs = doc_freq[word] / len(texts) * doc_freq[other]
        expected_count = -expected_docs * math.expm1(
            -2
            * COOCCURRENCE_WINDOW
            * (term_freq[word] / term_freq.total())
            * term_freq[other]
            / expected_docs
        )
        if count >= 2 and count > expected_count:
            scored_pairs[word].append(
                (
                    -2
                    * (
                        count * math.log(count / expected_count)
                        - count
                        + expected_count
                    ),
                    other,
                    count,
                )
            )
    expected = {
        (word, rank, other, count): -negated_score
        for word, pairs in scored_pairs.items()
        for rank, (negated_score, other, count) in enumerate(sorted(pairs)[:2], 1)
    }

    actual = {
        row[:4]: row[4]
        for row in collect_sorted(find_related_lemmas(articles, lexicon, limit=2))
    }

    assert len(expected) > 100 and actual == pytest.approx(expected)
