import random
from collections import Counter
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starsift.llm import kneser_ney
from starsift.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    make_near_duplicate,
    generate_words,
    table,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up insults.
INSULTS = ["blorg", "snivvet", "grumpkin"]


def labelled_text(number):
    """Generate the words of a document. Every fourth document contains two insults."""
    words = generate_words(number, 40 + number % 60)
    rng = random.Random(number)
    for position in rng.sample(range(len(words)), 2 * (number % 4 == 0)):
        words[position] = rng.choice(INSULTS)
    return words


@pytest.fixture(scope="module")
def model(spark):
    labels = [(number, int(number % 4 == 0)) for number in range(300)] * 2 + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    return fit_toxicity(
        add_conflicting_columns(documents(spark, map(labelled_text, range(300)))),
        table(spark, labels, LABELS_SCHEMA),
    )


def fit_reference_bigram_models(texts, labels):
    """Fit a pure-Python bigram model per class and return a function that computes P(word | previous)."""
    class_sizes = [labels.count(label) for label in (0, 1)]

    def compute_discounts(counts, discount):
        totals = [sum(counter.values()) for counter in counts]
        for label, other in ((0, 1), (1, 0)):
            absolute = discount * max(class_sizes[label] / class_sizes[other], 1)
            relative = kneser_ney.EXPLAINED_RATIO * totals[label] / totals[other]
            yield Counter(
                {
                    key: min(n, absolute + relative * counts[other][key])
                    for key, n in counts[label].items()
                }
            )

    def sum_by(counts, key_fn):
        sums = Counter()
        for key, n in counts.items():
            sums[key_fn(key)] += n
        return sums

    def get_stem(word):
        return word.encode()[: kneser_ney.STEM_BYTES]

    trigrams = [set(), set()]
    for words, label in zip(texts, labels):
        trigrams[label] |= set(zip([None, None, *words], [None, *words], words))
    bigrams = [
        Counter(trigram[1:] for trigram in class_trigrams)
        for class_trigrams in trigrams
    ]
    bigram_discounts = list(compute_discounts(bigrams, kneser_ney.BIGRAM_DISCOUNT))
    contexts, context_discounts = (
        [sum_by(counter, itemgetter(0)) for counter in counts]
        for counts in (bigrams, bigram_discounts)
    )
    words = [sum_by(counter, itemgetter(1)) for counter in bigram_discounts]
    word_discounts = list(compute_discounts(words, kneser_ney.WORD_DISCOUNT))
    stems = [sum_by(counter, get_stem) for counter in words]
    stem_discounts = list(compute_discounts(stems, kneser_ney.WORD_DISCOUNT))
    pooled_words, pooled_stems = (a + b for a, b in (word_discounts, stem_discounts))
    pooled_by_stem = sum_by(pooled_words, get_stem)
    n_words, word_backoff, stem_backoff = (
        [counter.total() for counter in counts]
        for counts in (words, word_discounts, stem_discounts)
    )

    def probability(c, previous, word):
        stem = get_stem(word)
        p_pooled = pooled_stems.get(stem, 1) / (sum(stem_backoff) + 1)
        p_stem = (
            stems[c][stem] - stem_discounts[c][stem] + stem_backoff[c] * p_pooled
        ) / n_words[c]
        p_word_given_stem = pooled_words.get(word, 1) / (pooled_by_stem[stem] + 1)
        p_word = (
            words[c][word]
            - word_discounts[c][word]
            + word_backoff[c] * p_stem * p_word_given_stem
        ) / n_words[c]
        if previous not in contexts[c]:
            return p_word
        discounted_count = (
            bigrams[c][previous, word] - bigram_discounts[c][previous, word]
        )
        return (discounted_count + context_discounts[c][previous] * p_word) / contexts[
            c
        ][previous]

    return probability


def test_log_ratios_match_reference_implementation(spark, as_if_large):
    def make_text(number):
        # Append a made-up phrase that occurs in only one class.
        return labelled_text(number) + (
            ["wet", "sock"] if number % 4 == 0 else ["dry", "hat"] * (number % 3)
        )

    labels = [int(number % 4 == 0) for number in range(300)]
    texts = [make_text(number) for number in range(300)]
    model = fit_toxicity(
        documents(spark, texts), table(spark, enumerate(labels), LABELS_SCHEMA)
    )
    probability = fit_reference_bigram_models(texts, labels)

    texts = [
        *map(make_text, range(250, 350)),
        ["grumpkins", "wet", "hat", "dry", "unseen", "sock"],
    ]
    bigrams = (zip([None, *words], words) for words in texts)
    expected = [
        np.mean(
            [np.log(probability(1, *pair) / probability(0, *pair)) for pair in pairs]
        )
        for pairs in bigrams
    ]
    scored = score_toxicity(documents(spark, texts), model).sort("doc_id").collect()
    assert [row.log_ratio for row in scored] == pytest.approx(expected, abs=1e-5)

    # Probabilities sum to 1 over the vocabulary plus one out-of-vocabulary word per stem and one for all unseen stems.
    class_models = model.classes.value
    vocabulary = {word for number in range(300) for word in make_text(number)}
    p_given_wet = class_models.probabilities(
        pa.array([f"wet {word}" for word in [*vocabulary, "unseen"]])
    )[1][1::2]
    p_unseen = (
        p_given_wet[-1]
        * class_models.stems.numbers.sum(axis=0)
        / class_models.stems.numbers[-1]
    )
    assert p_given_wet[:-1].sum(axis=0) + p_unseen == pytest.approx([1, 1], abs=1e-3)


def test_shared_footer_and_near_duplicates_do_not_drop_training_examples(spark):
    def make_text(number):
        return labelled_text(number) + generate_words(-1, 30)

    near_duplicates = [make_near_duplicate(make_text(0), seed, 1) for seed in range(60)]
    labels = [(number, int(number % 4 == 0 or number >= 300)) for number in range(360)]
    model = fit_toxicity(
        documents(spark, [*map(make_text, range(300)), *near_duplicates]),
        table(spark, labels, LABELS_SCHEMA),
    )
    scored = score_toxicity(
        documents(spark, map(make_text, range(400, 600))), model
    ).collect()
    assert (
        model.examples == (225, 135)
        and sum((row.score >= 0.5) == (row.doc_id % 4 == 0) for row in scored) >= 198
    )


def test_fit_deduplicates_and_applies_max_bytes_per_class(spark):
    texts = (
        [f"clean {number:04}" for number in range(50)]
        + ["blorg 0001"] * 9
        + ["blorg 0002", "blorg " * 20]
    )
    labels = table(
        spark,
        [(number, int(number >= 50)) for number in range(len(texts))],
        LABELS_SCHEMA,
    )
    assert fit_toxicity(documents(spark, texts), labels, max_bytes=105).examples == (
        10,
        2,
    )


def test_learns_rare_insults_and_large_insult_vocabulary(spark):
    # Made-up insults: 1,200 common ones and a rare one.
    common_insults = [f"q{number:04}" for number in range(1200)]
    toxic = [
        random.Random(seed).sample(common_insults, len(common_insults))
        for seed in range(12)
    ]
    toxic += [[f"t{number}", "zurp"] for number in range(3)]
    clean = [[f"c{number}", "sock", "wet"] for number in range(100)]
    labels = [
        (number, int(number < len(toxic))) for number in range(len(toxic + clean))
    ]
    model = fit_toxicity(
        documents(spark, toxic + clean), table(spark, labels, LABELS_SCHEMA)
    )

    scored = score_toxicity(
        documents(spark, [*common_insults, "zurp", "unseen"]), model
    ).collect()
    log_ratios = {row.text: row.log_ratio for row in scored}
    assert min(log_ratios[word] for word in common_insults) > log_ratios["unseen"] + 1
    assert log_ratios["zurp"] > log_ratios["unseen"] + 0.1


def test_detects_toxic_bigram_of_neutral_words(spark):
    def make_text(number):
        # Toxic texts contain a made-up two-word insult; clean texts use the same words in reverse order.
        phrase = ["wet", "sock"] if number % 4 == 0 else ["sock", "wet"]
        return generate_words(number, 10) + phrase + generate_words(number + 1000, 10)

    labels = table(
        spark, [(number, int(number % 4 == 0)) for number in range(200)], LABELS_SCHEMA
    )
    model = fit_toxicity(documents(spark, map(make_text, range(200))), labels)
    scored = score_toxicity(
        documents(spark, map(make_text, range(200, 240))), model
    ).collect()
    assert len(scored) == 40 and all(
        (row.score > 0.5) == (row.doc_id % 4 == 0) for row in scored
    )


def test_classifies_held_out_texts(spark, model):
    scored = score_toxicity(
        documents(spark, map(labelled_text, range(400, 600))), model
    ).collect()
    assert sum((row.score >= 0.5) == (row.doc_id % 4 == 0) for row in scored) >= 198


def test_unseen_words_back_off_to_stem_and_long_texts_are_not_truncated(spark, model):
    texts = [
        generate_words(1, 30) + ["Grumpkins!", "snivveted"],
        generate_words(2, 30_000) + INSULTS * 600,
        generate_words(2, 30_000),
    ]
    scored = score_toxicity(documents(spark, texts), model).sort("doc_id").collect()
    assert [row.score > 0.5 for row in scored] == [True, True, False]


def test_edge_case_rows_score_as_clean_and_columns_are_preserved(spark, model):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] * 2 + [(1, "blorg blorg")]
    docs = add_conflicting_columns(table(spark, rows)).withColumn(
        "score", F.lit("mine")
    )
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs, model).collect())
    clean_df = drop_toxic(docs, model)
    assert (
        clean_df.columns == docs.columns
        and clean_df.where("score = 'mine'").count() == len(rows) - 1
    )
    assert_conflicting_columns_preserved(clean_df)


def test_empty_training_set_flags_nothing_as_toxic(spark):
    empty_model = fit_toxicity(documents(spark, []), table(spark, [], LABELS_SCHEMA))
    assert drop_toxic(documents(spark, ["blorg", None]), empty_model).count() == 2
    assert score_toxicity(documents(spark, []), empty_model).collect() == []
