"""A toxicity classifier trained with weak supervision (Ratner et al., "Snorkel", 2017).

1. Lexicon and regex labeling functions (voters) run on every document. Two of the lexicons are
   learned from labels.
2. A label model estimates voter accuracies and correlations from the votes on the whole corpus,
   and assigns each document a posterior label.
3. A linear classifier is trained on those posteriors. It uses bag-of-words features alongside the
   lexicon and regex features (cues), so it can learn abuse that no voter detects.

Scores depend only on the text.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, struct, xxhash64

from rollcall.llm.batches import to_list_array, sizes_to_offsets, with_arrow_column
from rollcall.llm.label_model import LabelModel, fit_label_model, sigmoid
from rollcall.llm.lexicons import BUILT_IN_LEXICONS, BagsOfWords, learn_terms
from rollcall.llm.linear import SparseMatrix, fit_logistic
from rollcall.llm.sampling import bounded_sample
from rollcall.sources.scratch import materialize, short_lived_scratch

THRESHOLD = 0.5

PATTERNS = {
    "name_calling": r"(?i)\byou(?: are|'re)? (?:such |just )?(?:an? )?(?:\w+ )?"
    r"(?:idiot|moron|loser|fool|clown|pig|joke|disgrace|waste of|piece of)\b",
    "dismissal": r"(?i)\b(?:shut (?:up|your)|go to hell|screw you|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:(?:will|'ll|gonna|going to) (?:kill|hurt) you"
    r"|kill yourself|hope you die)\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|[1!]d[i1!][o0]t)",
}

# Each lexicon has two voters, defined by (minimum hits, minimum fraction of the text's words).
LEXICON_VOTERS = {"some": (2, 0.003), "dense": (2, 0.01)}

WORD_FEATURES = 2**18
_L2_PENALTY = 0.1
_PRIOR_BIAS = -2.0
_TRAINING_BLOCK_SIZE = 1000

_EVIDENCE_SCHEMA = "votes bigint, cues array<double>, words array<int>"


class VoterEnsemble:
    """Computes votes and classifier features from the same lexicons and patterns."""

    def __init__(self, lexicons: Mapping[str, Sequence[str]]):
        self.lexicons = dict(lexicons)
        names = [
            f"{name}_{level}" for level in LEXICON_VOTERS for name in [*lexicons, "any"]
        ]
        self.voters = [*names, *PATTERNS]

    def votes(self, texts: pa.Array) -> pa.Array:
        """Return a bitmask of the voters that fire on each text."""
        return pa.array(self._look(texts, BagsOfWords(texts))[0])

    def evidence(self, texts: pa.Array) -> pa.Array:
        """Return each text's `votes`, lexicon and regex features (`cues`), and hashed `words`."""
        bags = BagsOfWords(texts)
        votes, cues = self._look(texts, bags)
        vocab = bags.forms.view(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, vocab), np.int64, len(vocab)
        )
        # Sort so that floating-point rounding does not depend on the other texts in the batch.
        entries = np.sort(
            bags.rows * WORD_FEATURES + word_hashes[bags.ids] % WORD_FEATURES
        )
        word_offsets = sizes_to_offsets(np.bincount(bags.rows, minlength=len(texts)))
        columns = [
            votes,
            to_list_array(cues.ravel(), np.arange(len(texts) + 1) * cues.shape[1]),
            to_list_array((entries % WORD_FEATURES).astype(np.int32), word_offsets),
        ]
        return pa.StructArray.from_arrays(columns, ["votes", "cues", "words"])

    def unpack(self, masks: np.ndarray) -> np.ndarray:
        return masks[:, None] >> np.arange(len(self.voters)) & 1

    def _look(
        self, texts: pa.Array, bags: BagsOfWords
    ) -> tuple[np.ndarray, np.ndarray]:
        hits = bags.hits(list(self.lexicons.values()))
        hit_rates = hits / np.maximum(bags.lengths, 1)[:, None]
        matches = [
            np.array(pc.match_substring_regex(texts, pattern))
            for pattern in PATTERNS.values()
        ]
        lexicon_votes = [
            (hits >= min_hits) & (hit_rates >= min_rate)
            for min_hits, min_rate in LEXICON_VOTERS.values()
        ]
        votes = np.column_stack([*lexicon_votes, *matches]) @ (
            1 << np.arange(len(self.voters))
        )
        hit_features = [
            hits > 0,
            hits > 1,
            np.log1p(hits),
            np.log1p(200 * np.minimum(hit_rates, 0.03)),
        ]
        return votes, np.column_stack([np.ones(len(texts)), *hit_features, *matches])


class ToxicityModel(NamedTuple):
    """The voter ensemble, its fitted label model and the classifier weights."""

    panel: VoterEnsemble
    label_model: LabelModel
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(_build_features(self.panel.evidence(texts)).dot(self.weights))
        )

    def voter_accuracies(self) -> dict[str, float]:
        return dict(zip(self.panel.voters, self.label_model.accuracies().tolist()))


def train_toxicity(
    docs: DataFrame,
    labels_df: DataFrame,
    rows_per_label: int = 8000,
    classifier_rows: int = 12_000,
    classifier_words: int = 5_000_000,
) -> ToxicityModel:
    """Train on `docs`. `labels_df` (`doc_id`, `toxic`) may cover any subset of them, or be empty.

    Lexicons are learned from at most `rows_per_label` documents per label. The label model uses
    all documents. The classifier is fitted on at most `classifier_rows` documents, whose distinct
    word counts sum to at most `classifier_words`.

    Null labels are ignored, and conflicting labels for an id resolve to toxic. If the documents
    have no toxicity signal, as in an empty table, the model classifies nothing as toxic.
    """
    texts_df = docs.select(col("doc_id").cast("bigint"), "text")
    gold_df = labels_df.select(col("doc_id").cast("bigint"), "toxic").dropna()
    gold_df = gold_df.groupBy("doc_id").agg(
        F.max(col("toxic").cast("double")).alias("label")
    )

    with short_lived_scratch(docs.sparkSession):
        clean_df, toxic_df = (gold_df.filter(col("label") == label) for label in (0, 1))
        samples = [
            bounded_sample(df, rows_per_label, "doc_id") for df in (clean_df, toxic_df)
        ]
        terms = learn_terms(
            materialize(
                _get_sample_texts(texts_df, samples[0].union(samples[1])), "labelled"
            )
        )
        ensemble = VoterEnsemble(
            {
                **{
                    name: lexicon.split() for name, lexicon in BUILT_IN_LEXICONS.items()
                },
                "learned_words": [term for term in terms if not term.endswith("*")],
                "learned_stems": [term for term in terms if term.endswith("*")],
            }
        )
        label_model = _train_label_model(texts_df, gold_df, ensemble)

        ids_df = texts_df.select("doc_id").dropna().distinct()
        sampled_ids_df = bounded_sample(ids_df, classifier_rows, "doc_id")
        sample_df = _get_sample_texts(
            texts_df, sampled_ids_df.join(gold_df, "doc_id", "left")
        )
        examples = with_arrow_column(
            sample_df, "evidence", ensemble.evidence, _EVIDENCE_SCHEMA
        ).drop("text")
        examples = _collect_within_word_budget(
            materialize(examples, "examples"), classifier_words
        )
    return ToxicityModel(
        ensemble, label_model, _fit_classifier(examples, ensemble, label_model)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` score from 0 to 1 to every row. Null text is treated as empty.

    An existing `toxicity` column is replaced, and all other columns are preserved.
    """
    return with_arrow_column(docs, "toxicity", model.scores, "double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    scored_df = score_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return scored_df.filter(col("toxicity") < threshold).select("row.*")


def _get_sample_texts(texts_df: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Return one text for each (`doc_id`, `label`) in a bounded sample."""
    joined_df = texts_df.join(broadcast(sample_df), "doc_id")
    return joined_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def _train_label_model(
    texts_df: DataFrame, gold_df: DataFrame, ensemble: VoterEnsemble
) -> LabelModel:
    """Fit the label model, collecting only a vote histogram whose size the voter count bounds."""
    votes_df = (
        with_arrow_column(texts_df, "votes", ensemble.votes, "bigint")
        .groupBy("doc_id", "votes")
        .count()
    )
    histogram_df = (
        votes_df.join(gold_df, "doc_id", "left").groupBy("votes", "label").sum("count")
    )
    histogram = histogram_df.toArrow().sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    masks, labels, counts = (column.to_numpy() for column in histogram.columns)
    return fit_label_model(ensemble.unpack(masks), counts, labels)


def _collect_within_word_budget(examples_df: DataFrame, max_words: int) -> pa.Table:
    """Limit a bounded sample to `max_words` words in total, and collect it sorted by id."""
    sizes_df = examples_df.select("doc_id", size("evidence.words").alias("words"))
    running_total = F.sum("words").over(Window.orderBy(xxhash64("doc_id")))
    selected_df = sizes_df.withColumn("words", running_total).filter(
        col("words") <= max_words
    )
    return (
        examples_df.join(broadcast(selected_df), "doc_id", "left_semi")
        .orderBy("doc_id")
        .toArrow()
    )


def _fit_classifier(
    examples: pa.Table, ensemble: VoterEnsemble, label_model: LabelModel
) -> np.ndarray:
    prior = np.zeros(WORD_FEATURES + len(ensemble.evidence(pa.array([""]))[0]["cues"]))
    prior[WORD_FEATURES] = _PRIOR_BIAS
    blocks = []
    for start in range(0, len(examples), _TRAINING_BLOCK_SIZE):
        block = examples.slice(start, _TRAINING_BLOCK_SIZE)
        evidence = block["evidence"].combine_chunks()
        labels = block["label"].to_numpy()
        posteriors = label_model.posterior(
            ensemble.unpack(evidence.field("votes").to_numpy())
        )
        blocks.append(
            (_build_features(evidence), np.where(np.isnan(labels), posteriors, labels))
        )
    return fit_logistic(blocks, prior, _L2_PENALTY)


def _build_features(evidence: pa.Array) -> SparseMatrix:
    """Build a matrix of L2-normalized hashed words followed by cues. The first cue is the bias."""
    _, cues, words = evidence.flatten()
    word_rows, cue_rows = (
        pc.list_parent_indices(lists).to_numpy() for lists in (words, cues)
    )
    cue_columns = (
        WORD_FEATURES + np.arange(len(cue_rows)) - cue_rows.searchsorted(cue_rows)
    )
    word_values = words.value_lengths().to_numpy()[word_rows] ** -0.5
    return SparseMatrix(
        len(evidence),
        np.append(word_rows, cue_rows).astype(np.min_scalar_type(len(evidence))),
        np.append(words.flatten().to_numpy(), cue_columns).astype(np.int32),
        np.append(word_values, cues.flatten().to_numpy()).astype(np.float32),
    )
