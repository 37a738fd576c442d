"""Lexicons of abusive terms, either built in or learned from labeled documents.

A term is a lowercase word stripped of surrounding punctuation, or a stem such as `idio*`.
"""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, log

from rollcall.llm.batches import map_documents
from rollcall.llm.minhash import compute_band_keys, shingle_sets, signatures
from rollcall.llm.words import TokenizedTexts
from rollcall.sources.scratch import materialize

# Common abusive terms in English, German, French and Spanish. Slurs are left to learned lexicons.
BUILT_IN_LEXICONS = {
    "insults": """
        idiot* moron* imbecil* loser losers clown clowns fool fools jerk dumb dumbass stupid*
        cretin* dummkopf trottel vollidiot depp imbécile* crétin* abruti* imbécil estúpid*
        gilipollas
        """,
    "contempt": """
        scum scumbag* trash garbage filth vermin parasite pathetic worthless disgusting subhuman
        abschaum widerlich erbärmlich ordure racaille minable escoria asqueros* patétic*
        """,
    "profanity": """
        fuck* motherfu* shit shitty bullshit asshole* bitch* bastard bastards wanker* dickhead*
        scheiß* arschloc* wichser merde putain connard* salope* mierda cabrón puta joder
        """,
}

STEM_LENGTHS = range(4, 9)

# A learned term must meet a minimum lift (frequency in toxic versus clean texts) and a minimum
# log-likelihood ratio, and appear in at least two unrelated toxic documents.
MIN_LIFT = 10
MIN_EVIDENCE = 6
MAX_LEARNED_TERMS = 4000

_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"


class BagsOfWords:
    """Sparse word counts for a batch: text `rows[i]` contains `forms[ids[i]]` `counts[i]` times."""

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts(texts)
        trimmed = pc.utf8_trim(words.vocabulary.view(pa.string()), _PUNCTUATION)
        forms = pc.utf8_lower(trimmed).dictionary_encode()
        rows = np.repeat(np.arange(len(texts)), words.counts)
        packed_keys, self.counts = np.unique(
            rows << 32 | forms.indices.to_numpy()[words.ids], return_counts=True
        )
        self.rows = packed_keys >> 32
        self.ids = packed_keys & 0xFFFFFFFF
        self.forms = forms.dictionary
        self.lengths = words.counts

    def terms(self) -> Iterator[pa.Array]:
        """Yield the word forms, then their stems of each length (null if the word is too short)."""
        yield self.forms
        word_lengths = pc.utf8_length(self.forms)
        for length in STEM_LENGTHS:
            eligible_forms = pc.if_else(
                pc.greater_equal(word_lengths, length), self.forms, None
            )
            stems = pc.utf8_slice_codeunits(eligible_forms, 0, length)
            yield pc.binary_join_element_wise(stems, "*", "")

    def hits(self, lexicons: Sequence[Sequence[str]]) -> np.ndarray:
        """Count matching words per text and lexicon. The last column counts words in any lexicon."""
        bitmasks: dict[str, int] = {}
        for lexicon_index, terms in enumerate(lexicons):
            for term in terms:
                bitmasks[term] = (
                    bitmasks.get(term, 1 << len(lexicons)) | 1 << lexicon_index
                )
        vocab = pa.array(bitmasks, pa.string())
        term_masks = np.array([*bitmasks.values(), 0])

        form_masks = np.zeros(len(self.forms), int)
        for terms in self.terms():
            form_masks |= term_masks[
                pc.index_in(terms, value_set=vocab).fill_null(-1).to_numpy()
            ]
        matched = np.flatnonzero(form_masks[self.ids])
        in_lexicon = (
            form_masks[self.ids[matched], None] >> np.arange(len(lexicons) + 1) & 1
        )
        hits = np.zeros((len(self.lengths), len(lexicons) + 1), int)
        np.add.at(hits, self.rows[matched], in_lexicon * self.counts[matched, None])
        return hits


def learn_terms(labeled_df: DataFrame) -> list[str]:
    """Return the terms most predictive of toxicity, ranked by log-likelihood ratio.

    `labeled_df` must be a bounded sample of (`doc_id`, `text`, `label`) with unique ids.
    """
    weighted_df = labeled_df.join(
        broadcast(_compute_near_duplicate_weights(labeled_df)), "doc_id"
    )
    counts_df = map_documents(
        weighted_df,
        _count_terms,
        "term string, toxic double, clean double, toxic_docs double",
    )
    totals_df = counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in counts_df.columns[1:])
    )
    totals_df = materialize(
        totals_df.filter("term IS NULL OR toxic_docs > 1.5"), "terms"
    )

    grand_total = totals_df.filter("term IS NULL").first()
    if not grand_total or not grand_total.toxic or not grand_total.clean:
        return []
    base_rate = grand_total.toxic / (grand_total.toxic + grand_total.clean)
    toxic, clean = col("toxic"), col("clean")
    lift = (toxic / base_rate) / ((clean + 1) / (1 - base_rate))
    llr = sum(
        coalesce(observed * log(observed / (expected_rate * (toxic + clean))), lit(0))
        for observed, expected_rate in [(toxic, base_rate), (clean, 1 - base_rate)]
    )
    candidates_df = totals_df.dropna().filter(
        (lift >= MIN_LIFT) & (llr >= MIN_EVIDENCE)
    )
    top_terms_df = candidates_df.orderBy(F.round(llr, 6).desc(), "term").limit(
        MAX_LEARNED_TERMS
    )
    return [row.term for row in top_terms_df.collect()]


def _compute_near_duplicate_weights(labeled_df: DataFrame) -> DataFrame:
    """Weight each document by the inverse size of its largest LSH bucket.

    Without this, rare words repeated across near-duplicates would all appear predictive.
    """
    num_bands = 8

    def assign_buckets(batch: pa.RecordBatch) -> dict[str, object]:
        keys = compute_band_keys(
            signatures(shingle_sets(batch["text"], 3), 3 * num_bands), num_bands
        )
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), num_bands)
        return {"doc_id": doc_ids, "bucket": keys.view(np.int64).ravel()}

    buckets_df = map_documents(
        labeled_df, assign_buckets, "doc_id bigint, bucket bigint"
    )
    bucket_sizes_df = buckets_df.withColumn(
        "crowd", count("*").over(Window.partitionBy("bucket"))
    )
    return bucket_sizes_df.groupBy("doc_id").agg((1 / F.max("crowd")).alias("weight"))


def _count_terms(batch: pa.RecordBatch) -> dict[str, object]:
    """Sum weighted counts of each text's distinct words by term and label.

    The row with a null term holds the totals over all words.
    """
    bags = BagsOfWords(batch["text"])
    labels = batch["label"].to_numpy()
    weights = batch["weight"].to_numpy()
    toxic_weights = weights * labels
    clean_weights = weights * (1 - labels)

    term_arrays = [pa.nulls(1, pa.string())]
    counts = [
        [[toxic_weights[bags.rows].sum()], [clean_weights[bags.rows].sum()], [0.0]]
    ]
    for terms in bags.terms():
        encoded = terms.dictionary_encode()
        num_terms = len(encoded.dictionary)
        term_ids = encoded.indices.fill_null(num_terms).to_numpy()[bags.ids]
        doc_term_keys = np.unique(
            (bags.rows << 32 | term_ids)[toxic_weights[bags.rows] > 0]
        )
        sums = [
            np.bincount(term_ids, toxic_weights[bags.rows], num_terms + 1),
            np.bincount(term_ids, clean_weights[bags.rows], num_terms + 1),
            np.bincount(
                doc_term_keys & 0xFFFFFFFF,
                toxic_weights[doc_term_keys >> 32],
                num_terms + 1,
            ),
        ]
        term_arrays.append(encoded.dictionary)
        counts.append(np.array(sums)[:, :num_terms])
    totals = dict(zip(["toxic", "clean", "toxic_docs"], np.hstack(counts)))
    return {"term": pa.concat_arrays(term_arrays), **totals}
