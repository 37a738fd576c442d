import random
from collections import Counter

import pytest

from rollcall.llm import passages
from rollcall.llm.passages import find_repeated_passages, remove_repeated_passages
from rollcall.operators import skew
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
    split_words,
)


def brute_force(rows, window_size):
    def sliding_windows(words):
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for window in sliding_windows(split_words(text)) if doc_id is not None else []:
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    results = Counter()
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for i, window in enumerate(sliding_windows(words)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                removed_positions.update(range(i, i + window_size))
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), remaining_words] += 1
    return results


def cleaned(docs, window_size):
    return Counter(
        (
            row.doc_id,
            row.cleaned.n_words,
            row.cleaned.n_removed,
            tuple(split_words(row.cleaned.text)),
        )
        for row in find_repeated_passages(docs, window_size).collect()
    )


def test_repeated_passages_and_edge_cases_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 30)
    monkeypatch.setattr(passages, "AUTOMATON_WORDS", 2000)
    rng = random.Random(1)
    source_words = random_text(100, 400).split()

    def sample_excerpt():
        start = rng.randrange(300)
        return rng.choice([" ", "\n", " \t"]).join(
            source_words[start : start + rng.randint(45, 100)]
        )

    texts = [
        f"{random_text(seed, 9)} {sample_excerpt()} {sample_excerpt()}"
        for seed in range(200, 260)
    ]
    texts += [
        f"{random_text(seed, 30)} {random_text(101, 55)} {random_text(seed, 3)}"
        for seed in range(300, 400)
    ]
    texts += (
        [random_text(102, 49)] * 2
        + [random_text(103, 50)] * 2
        + ["ha " * 70, "ha " * 900, "ha ho " * 80]
    )
    texts += [
        f"{random_text(104, 60)} {random_text(104, 60)}",
        random_text(105, 60),
        random_text(105, 60).upper(),
    ]
    rows = [
        *make_edge_case_rows(),
        *zip(rng.sample(range(10, 900), len(texts)), texts),
        (9, random_text(9, 5000)),
    ]
    assert cleaned(with_clashing_columns(documents(spark, rows)), 50) == brute_force(
        rows, 50
    )


@pytest.mark.parametrize("size", [1, 12])
def test_two_word_vocabulary_matches_brute_force(spark, size):
    rng = random.Random(size)
    rows = [
        (doc_id, " ".join(rng.choices(["a", "aa"], k=rng.randrange(90))))
        for doc_id in range(80)
    ]
    assert cleaned(documents(spark, rows), size) == brute_force(rows, size)


def test_removal_preserves_whitespace_and_columns_and_drops_emptied_documents(spark):
    shared_passage = random_text(1, 50)
    rows = [
        (1, shared_passage),
        (2, f"Title\n\n{shared_passage}\nThe  end"),
        (3, shared_passage),
        (4, None),
        (5, " "),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated_df = remove_repeated_passages(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        (row.doc_id, row.text, row.cleaned) for row in deduplicated_df.collect()
    ) == [
        (1, shared_passage, "extra"),
        (2, "Title\n\nThe  end", "extra"),
        (4, None, "extra"),
        (5, " ", "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
