"""Tests for lexicon derivation and for query expansion using the lexicon and thesaurus."""

from collections import defaultdict

from litrank import build_corpus
from litrank.learning.word_forms import derive_lexicon
from litrank.plans.learning import derive_word_forms
from litrank.plans.searches import rank_genes, rank_genes_widened
from tests.expected import create_df, collect_sorted
from tests.tables import make_literature_tables, write_tables


def get_equivalence_classes(term_lemma_pairs):
    terms_by_lemma = defaultdict(set)
    for term, lemma in term_lemma_pairs:
        terms_by_lemma[lemma].add(term)
    return sorted(map(sorted, terms_by_lemma.values()))


def test_only_inflections_of_the_same_word_share_a_lemma(spark):
    word_groups = [
        "regulate regulates regulated regulating",
        "mutated mutating",
        "stop stops stopped stopping",
        "bind binds binding",
        "study studies studied",
        "analysis analyses",
        "bacterium bacteria",
        "nucleus nuclei",
        "virus viruses",
        "loss losses",
        "cortex cortices",
        *"see seed asthma café cafe red ring".split(),
    ]
    vocabulary = create_df(
        spark,
        "term string",
        [(term,) for forms in word_groups for term in forms.split()],
    )
    assert get_equivalence_classes(
        collect_sorted(derive_lexicon(vocabulary))
    ) == sorted(sorted(forms.split()) for forms in word_groups)


def test_query_expansion_finds_genes_missed_by_plain_search(spark, tmp_path):
    texts = {
        pmid: " ".join(f"noise{pmid}x{i}" for i in range(12)) for pmid in range(60)
    }
    texts |= {pmid: f"seizure convulsion {texts[pmid]}" for pmid in range(10)}
    texts |= {101: "seizures", 102: "regulated", 103: "convulsions", 104: "régulated"}
    genes = {"PLAIN": [101], "VERB": [102], "RELATED": [103], "ACCENT": [104]}
    corpus_dir = str(tmp_path / "corpus")
    model_dir = str(tmp_path / "models")
    input_dir = write_tables(
        tmp_path / "inputs", **make_literature_tables(texts, genes), word_forms=None
    )
    build_corpus(spark, input_dir, corpus_dir, profile_texts=False)
    keywords = "Regulate SEIZURES"

    rows = rank_genes_widened(spark, None, corpus_dir, keywords, model_dir).collect()

    (plain_row,) = rank_genes(spark, None, corpus_dir, keywords).collect()
    expected = [(1, "PLAIN", plain_row.rank), (2, "RELATED", None), (3, "VERB", None)]
    assert [(row.gn, row.geneName, row.plain_rank) for row in rows] == expected
    assert rows[0].searched == [
        "regulate|regulated|regulates",
        "seizure|seizures",
        "convulsion|convulsions",
    ]
    widen_option_df = rank_genes(
        spark, None, corpus_dir, "regulating a seizure", widen=True, model_dir=model_dir
    )
    assert widen_option_df.collect() == [row[:-2] for row in rows]
