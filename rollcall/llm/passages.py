"""Deduplicate passages across documents using sharded Aho-Corasick automata.

A word is removed if it lies in a window of `window` words that also occurs in a document with a
smaller id. Shuffling every window would move several times the corpus size, so the job runs in
three stages:

1. Generate candidates. A window's anchor is its n-gram with the lowest hash, so identical windows
   have the same anchor (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Consecutive windows that
   share an anchor form a segment. Only segments whose anchor occurs in multiple documents are kept.
2. Verify. Identical segments are deduplicated into a variant. A repeated variant is a passage, and
   so is each range of windows shared by two variants of the same anchor.
3. Match. Passages are joined to the documents that may repeat them. Each shard of documents compiles
   its passages into an automaton and streams its texts through it, so the corpus is read once
   regardless of the number of shards.

Only the automata determine what is removed, and they compare words, not hashes.
"""

from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    posexplode,
    split,
    struct,
    when,
)

from rollcall.functions.columns import build_struct
from rollcall.llm.batches import (
    to_binary_array,
    to_list_array,
    map_documents,
    sizes_to_offsets,
    slice_by_size,
    concat_ranges,
    sanitized_text,
    with_arrow_column,
)
from rollcall.llm.staging import staged
from rollcall.llm.words import NgramHasher, TokenizedTexts, splitmix64
from rollcall.operators.skew import salted_join, with_group_aggregates
from rollcall.sources.scratch import materialize

WINDOW_WORDS = 50

# Maximum total words across the passages in one automaton, which takes about 40 MB.
AUTOMATON_WORDS = 200_000

_VARIANT_KEYS = ["anchor", "variant"]
_LETTERS_PER_WORD = 3
_CLEANED_SCHEMA = "text string, n_words bigint, n_removed bigint"


def find_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Add a `cleaned` struct with the deduplicated `text`, the original `n_words` and `n_removed`.

    Windows are matched against the original text, not the cleaned text, and repeats within one id
    are kept. Each word is removed with its trailing whitespace. Every row is returned. Null text is
    treated as empty, and a row with a null id neither loses a passage nor counts as its source. An
    existing `cleaned` column is replaced, and all other columns are preserved.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text").filter(
        col("doc_id").isNotNull()
    )
    candidates = staged(
        docs.sparkSession, "passages", lambda: _find_candidate_passages(texts, window)
    )
    passages_by_doc = candidates.groupBy("doc_id").agg(
        collect_set(struct("owner", "words")).alias("passages")
    )

    rows = docs.select(struct("*").alias("row"), col("doc_id").cast("bigint"))
    joined = salted_join(rows, passages_by_doc, ["doc_id"]).withColumn(
        "text", col("row.text")
    )
    input_struct = build_struct(
        doc_id="doc_id", text=sanitized_text(), passages="passages"
    )
    cleaned = with_arrow_column(
        joined, "cleaned", _remove_passages_from_batch, _CLEANED_SCHEMA, input_struct
    )
    return cleaned.select(
        col("row").withField("cleaned", col("cleaned")).alias("row")
    ).select("row.*")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove repeated passages from `text`, dropping rows that lose all their words."""
    wrapped = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    is_unchanged = col("cleaned.n_removed") == 0
    text = when(is_unchanged, col("text")).otherwise(col("cleaned.text"))
    remaining_docs = find_repeated_passages(wrapped, window).filter(
        is_unchanged | (col("cleaned.n_removed") < col("cleaned.n_words"))
    )
    return remaining_docs.select(
        col("row").withField("text", text).alias("row")
    ).select("row.*")


def _find_candidate_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return each passage's `words`, its source document (`owner`) and a later `doc_id` to search."""
    segments = materialize(_list_segments(docs, window), "segments")
    shared_segments = with_group_aggregates(
        segments,
        ["anchor"],
        first_doc=F.min("doc_id"),
        last_doc=F.max("doc_id"),
        lowest=F.min("variant"),
        highest=F.max("variant"),
    ).filter("first_doc < last_doc")
    has_multiple_variants = expr("lowest < highest").alias("contested")
    shared_segments = materialize(
        shared_segments.select(*segments.columns, has_multiple_variants),
        "shared-segments",
    )
    owners = shared_segments.groupBy(*_VARIANT_KEYS, "contested").agg(
        F.min("doc_id").alias("doc_id")
    )
    variants = materialize(_extract_variant_words(docs, owners, window), "variants")

    occurrences = shared_segments.drop("contested").unionByName(
        _find_shared_window_ranges(variants), True
    )
    variant_texts = variants.drop("windows").dropDuplicates(_VARIANT_KEYS)
    matches = salted_join(
        occurrences, variant_texts, _VARIANT_KEYS, "inner", shared_segments
    ).filter("owner < doc_id")
    word_slice = F.slice(
        split("words", " "), col("first") + 1, expr("last - first") + window
    )
    words = when(col("first").isNull(), col("words")).otherwise(
        array_join(word_slice, " ")
    )
    return matches.select("doc_id", "owner", words.alias("words"))


def _find_shared_window_ranges(variants: DataFrame) -> DataFrame:
    """Find the `first` and `last` window that each variant's owner shares with earlier variants.

    Identical windows are aligned on their anchor and overlap, so those in between are shared too.
    """
    windows = variants.select(
        *_VARIANT_KEYS, "owner", posexplode("windows").alias("place", "window")
    )
    first_occurrence = F.min(struct("owner", "variant", "place"))
    with_source = with_group_aggregates(
        windows, ["anchor", "window"], source=first_occurrence
    )
    return (
        with_source.filter("source.owner < owner")
        .groupBy("owner", *_VARIANT_KEYS, col("source.variant").alias("older"))
        .agg(F.min("source.place").alias("first"), F.max("source.place").alias("last"))
        .select("owner", "anchor", "older", "first", "last")
        .toDF("doc_id", *_VARIANT_KEYS, "first", "last")
    )


class _Segments(NamedTuple):
    """Row index, start position, window count, anchor hash and variant hash per segment in a batch."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    variants: np.ndarray

    def select(self, indexer: np.ndarray) -> "_Segments":
        return _Segments(*(values[indexer] for values in self))


def _extract_segments(
    words: TokenizedTexts, hasher: NgramHasher, window: int
) -> _Segments:
    """Return the distinct segments of each text."""
    ngram_size = max(1, window // 3)
    positions = np.arange(max(0, len(words.ids) - ngram_size + 1))
    ngram_hashes = hasher(positions, ngram_size).view(np.int64)

    # Pack the position into the low 32 bits, so the minimum is the leftmost lowest-hash n-gram.
    rolling_min = (ngram_hashes >> 32 << 32) | positions
    width = 1
    while step := min(width, window - ngram_size + 1 - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step

    rows, starts = words.windows(window)
    anchor_positions = rolling_min[starts] & 0xFFFFFFFF
    first_windows = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    window_counts = np.diff(first_windows, append=len(starts))
    variants = hasher(starts[first_windows], window_counts + window - 1).view(np.int64)
    anchors = ngram_hashes[anchor_positions[first_windows]]
    segments = _Segments(
        rows[first_windows], starts[first_windows], window_counts, anchors, variants
    )
    return segments.select(
        np.sort(
            np.unique(
                _hash_variants_with_rows(variants, segments.rows), return_index=True
            )[1]
        )
    )


def _hash_variants_with_rows(variants: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hash each (variant, row index) pair."""
    return variants.view(np.uint64) ^ splitmix64(rows.astype(np.uint64))


def _list_segments(docs: DataFrame, window: int) -> DataFrame:
    def process_batch(batch: pa.RecordBatch) -> dict[str, object]:
        words = TokenizedTexts(batch["text"])
        segments = _extract_segments(words, NgramHasher(words), window)
        doc_ids = batch["doc_id"].take(segments.rows)
        return {
            "doc_id": doc_ids,
            "anchor": segments.anchors,
            "variant": segments.variants,
        }

    return map_documents(
        docs, process_batch, "doc_id bigint, anchor bigint, variant bigint"
    )


def _extract_variant_words(
    docs: DataFrame, owners: DataFrame, window: int
) -> DataFrame:
    """Extract each variant's `words` from its owner.

    Window hashes (`windows`) are included only if the anchor has multiple variants.
    """

    def process_batch(batch: pa.RecordBatch) -> dict[str, object]:
        def is_requested(segments: _Segments, variants: pa.Array) -> np.ndarray:
            keys = _hash_variants_with_rows(
                variants.flatten().to_numpy(),
                pc.list_parent_indices(variants).to_numpy(),
            )
            return np.isin(
                _hash_variants_with_rows(segments.variants, segments.rows), keys
            )

        words = TokenizedTexts(batch["text"])
        hasher = NgramHasher(words)
        segments = _extract_segments(words, hasher, window)
        owned_segments = segments.select(is_requested(segments, batch["owned"]))
        lengths = owned_segments.windows + window - 1
        window_counts = owned_segments.windows * is_requested(
            owned_segments, batch["rivals"]
        )
        tokens = words.vocabulary.take(
            words.ids[concat_ranges(owned_segments.starts, lengths)]
        ).cast(pa.string())
        window_hashes = hasher(
            concat_ranges(owned_segments.starts, window_counts), window
        ).view(np.int64)
        return {
            "anchor": owned_segments.anchors,
            "variant": owned_segments.variants,
            "owner": batch["doc_id"].take(owned_segments.rows),
            "words": pc.binary_join(
                to_list_array(tokens, sizes_to_offsets(lengths)), " "
            ),
            "windows": to_list_array(window_hashes, sizes_to_offsets(window_counts)),
        }

    variants_by_doc = owners.groupBy("doc_id").agg(
        collect_list("variant").alias("owned"),
        collect_list(when(col("contested"), col("variant"))).alias("rivals"),
    )
    schema = "anchor bigint, variant bigint, owner bigint, words string, windows array<bigint>"
    return map_documents(
        salted_join(docs, variants_by_doc, ["doc_id"], "inner"), process_batch, schema
    )


def _remove_passages_from_batch(work: pa.Array) -> pa.Array:
    """Match a batch's candidate passages against all its texts and remove the duplicates."""
    ids, texts, passages = work.flatten()
    owner_ids, passage_texts = passages.flatten().flatten()
    encoded_passages = passage_texts.dictionary_encode()
    min_owner_ids = np.full(len(encoded_passages.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(
        min_owner_ids, encoded_passages.indices.to_numpy(), owner_ids.to_numpy()
    )

    n_docs = len(texts)
    words = TokenizedTexts(pa.concat_arrays([texts, encoded_passages.dictionary]))
    bounds = words.bounds[: n_docs + 1]
    offsets = words.offsets[: n_docs + 1]
    rows = np.repeat(np.arange(n_docs), words.counts[:n_docs])
    doc_ids = ids.fill_null(np.iinfo(np.int64).min).to_numpy()
    removed_words = np.flatnonzero(
        _mark_duplicate_words(words, rows, doc_ids, min_owner_ids)
    )

    ends = np.minimum(
        np.append(words.starts, offsets[-1])[removed_words + 1],
        offsets[rows[removed_words] + 1],
    )
    removed_bytes = concat_ranges(
        words.starts[removed_words], ends - words.starts[removed_words]
    )
    cleaned = to_binary_array(
        np.delete(words.data, removed_bytes),
        offsets - removed_bytes.searchsorted(offsets),
    )
    columns = [
        cleaned.view(pa.string()),
        np.diff(bounds),
        np.diff(removed_words.searchsorted(bounds)),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def _mark_duplicate_words(
    words: TokenizedTexts, rows: np.ndarray, doc_ids: np.ndarray, owner_ids: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the words inside a passage owned by a smaller document id.

    `words` holds the documents (with `doc_ids`) followed by the passages (with `owner_ids`), and
    `rows` maps each document word to its row. Each word is encoded as three characters from disjoint
    alphabets, which keeps the trie narrow and shallow and ensures matches start on a word boundary.
    """
    char_codes = np.column_stack(
        [words.ids & 63, (words.ids >> 6 & 63) + 64, (words.ids >> 12) + 128]
    )
    encoded = (char_codes + 1).astype("<u2").tobytes().decode("utf-16-le")
    corpus = encoded[: _LETTERS_PER_WORD * len(rows)]
    bounds = words.bounds[len(doc_ids) :]
    lengths = np.diff(bounds)
    char_offsets = (_LETTERS_PER_WORD * bounds).tolist()

    coverage_deltas = np.zeros(len(rows) + 1, np.int64)
    for shard in slice_by_size(lengths, AUTOMATON_WORDS):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_id in range(shard.start, shard.stop):
            automaton.add_word(
                encoded[char_offsets[passage_id] : char_offsets[passage_id + 1]],
                passage_id,
            )
        automaton.make_automaton()

        last_chars, passage_ids = np.fromiter(
            automaton.iter(corpus), np.dtype((np.int64, 2))
        ).T
        last_words = last_chars // _LETTERS_PER_WORD
        first_words = last_words + 1 - lengths[passage_ids]
        is_duplicate = (rows[first_words] == rows[last_words]) & (
            owner_ids[passage_ids] < doc_ids[rows[last_words]]
        )
        np.add.at(coverage_deltas, first_words[is_duplicate], 1)
        np.add.at(coverage_deltas, last_words[is_duplicate] + 1, -1)
    return np.cumsum(coverage_deltas[:-1]) > 0
