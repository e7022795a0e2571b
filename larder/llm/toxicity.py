"""Document- and sentence-level toxicity detection, trained on document-level labels.

A document is modelled as a bag of sentences and is toxic if any sentence is (see ``noisy_or``). Sentence features
(``cues``) are language-agnostic hashes of words and their stems. Features overrepresented in toxic documents are
selected by frequency, and their weights fitted, on a bounded sample of labelled documents. Scoring reads only the
text and requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import (
    run_length_encode,
    from_list_array,
    sizes_to_offsets,
    find_segment_indices,
    owners,
    sort_with_indices,
    to_list_array,
)
from larder.llm.hashing import GOLDEN_GAMMA, LOW_BYTE_MASKS, uint64_windows
from larder.llm.noisy_or import Bags, NoisyOr, sigmoid
from larder.llm.tasks import Columns, map_batches, map_texts, stored, sanitize_documents
from larder.llm.texts import (
    ALPHANUMERIC_TABLE,
    CASE_SENSITIVE_TABLE,
    SPACE,
    Texts,
    Words,
    lowercase_utf8,
    split_words,
)

STEM_BYTES = (4, 5, 6, 7, 8)
FEATURE_HASH_BITS = 40
FILTER_BITS = 20
# Feature selection thresholds: the minimum likelihood-ratio statistic and the minimum lift in toxic documents.
MIN_EVIDENCE = 20.0
MIN_LIFT = 3.0
# L1 penalty for a feature at MIN_EVIDENCE. The penalty decreases as the evidence grows.
REGULARIZATION_STRENGTH = 0.5

_EVERY_SENTENCE = -1
_SENTENCE_ENDS = bytes(byte in b".!?" for byte in range(256))


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes (``cues``) and a noisy-OR model with one weight per feature."""

    cues: np.ndarray
    noisy_or: NoisyOr

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labels: int = 100_000,
        max_features: int = 20_000,
        max_occurrences: int = 2_000_000,
    ) -> "ToxicityModel":
        """Train on documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``, ignoring the rest.

        At most ``max_labels`` labels are sampled by id hash. This bounds the broadcast size, and the texts are never
        shuffled. The model has at most ``max_features`` weights. If the selected features occur more than
        ``max_occurrences`` times, whole documents are downsampled proportionally before fitting. Unless both classes
        are present, no features are selected and scores follow the available labels, or are near 0 if there are none.
        """
        labels = labels.select(
            F.col("doc_id").cast("long"), F.col("toxic").try_cast("int")
        ).filter("toxic IN (0, 1)")
        matched_labels = labels.distinct().join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        sampled_labels = F.broadcast(
            matched_labels.orderBy(F.hash("doc_id"), "doc_id", "toxic").limit(
                max_labels
            )
        )
        labelled_docs = stored(
            sanitize_documents(docs).join(sampled_labels, "doc_id"), "labelled"
        )
        features = _select_features(labelled_docs, max_features)
        schema = (
            "doc_id long, toxic int, size long, sentences array<int>, cues array<int>"
        )
        bags = stored(
            map_batches(
                labelled_docs, partial(_featurize_batch, features), schema, "toxic"
            ),
            "bags",
        )
        sample_fraction = max_occurrences / (
            bags.agg(F.sum(F.size("cues"))).first()[0] or 1
        )
        sample = (
            bags.filter(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= sample_fraction)
            .toArrow()
            .sort_by("doc_id")
        )

        (local_indices, offsets), sizes = (
            from_list_array(sample["sentences"]),
            sample["size"].to_numpy(),
        )
        sentence_indices = sizes_to_offsets(sizes)[owners(offsets)] + local_indices
        train_bags, _ = _build_bags(
            sizes_to_offsets(sizes),
            sentence_indices,
            from_list_array(sample["cues"])[0],
        )
        model = NoisyOr.fit(
            train_bags,
            sample["toxic"].to_numpy() == 1,
            REGULARIZATION_STRENGTH * MIN_EVIDENCE / features["evidence"],
        )
        is_active = model.weights > 0
        return cls(
            features["cue"][is_active],
            NoisyOr(model.weights[is_active], model.bias, model.leak),
        )

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, a document ``score`` from 0 to 1, ``n_sentences`` and the ``offending`` sentences.

        Offending sentences are those that reach ``threshold``, or the highest-scoring ones if only the document does.
        Each has ``start`` and ``end`` UTF-8 byte offsets, a ``score`` and its ``text``. A sentence ends at a line feed
        or at whitespace after ``.``, ``!`` or ``?``. Null or empty text gets the minimum score. Rows with a null id are
        dropped, duplicate rows are each scored, and other columns are ignored.
        """
        offending_type = (
            "array<struct<start: long, end: long, score: double, text: string>>"
        )
        schema = (
            f"doc_id long, score double, n_sentences long, offending {offending_type}"
        )
        return map_texts(
            sanitize_documents(docs),
            partial(_score_texts, self.cues, self.noisy_or, threshold),
            schema,
        )


@dataclass(frozen=True)
class _Sentences:
    """Sentences with at least one word: their byte ranges, lowercased ``words`` and per-document offsets."""

    starts: np.ndarray
    ends: np.ndarray
    words: Words
    doc_offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "_Sentences":
        candidate_ends = (
            np.flatnonzero(
                np.frombuffer(texts.data.tobytes().translate(_SENTENCE_ENDS), bool)
            )
            + 1
        )
        is_space = (
            np.frombuffer(CASE_SENSITIVE_TABLE, np.uint8)[texts.data[candidate_ends]]
            == SPACE
        )
        ends, _ = run_length_encode(
            np.sort(
                np.append(
                    candidate_ends[is_space], np.flatnonzero(texts.data == ord("\n"))
                )
            )
        )
        offsets = np.append(0, ends + 1)
        words = split_words(*lowercase_utf8(texts.data, offsets), ALPHANUMERIC_TABLE)
        non_empty = np.flatnonzero(words.per_document)
        words = Words(
            words.data,
            words.offsets,
            np.append(words.doc_offsets[non_empty], words.doc_offsets[-1]),
        )
        return cls(
            offsets[non_empty],
            ends[non_empty],
            words,
            np.searchsorted(offsets[non_empty], texts.offsets),
        )

    def cues(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word indices, feature hashes) for whole words, then for each stem length, skipping shorter words."""
        sizes = np.diff(self.words.offsets)
        yield np.arange(len(sizes)), (
            self.words.hashes() >> 64 - FEATURE_HASH_BITS
        ).view(np.int64)
        word_indices = np.flatnonzero(sizes > STEM_BYTES[0])
        sizes = sizes[word_indices]
        prefixes = uint64_windows(self.words.data)[self.words.offsets[word_indices]]
        for stem_size in STEM_BYTES:
            eligible = np.flatnonzero(sizes > stem_size)
            word_indices = word_indices[eligible]
            sizes = sizes[eligible]
            prefixes = prefixes[eligible]
            yield word_indices, (
                (prefixes & LOW_BYTE_MASKS[stem_size]) * GOLDEN_GAMMA
                >> 64 - FEATURE_HASH_BITS
            ).view(np.int64)

    def find(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence index, feature index) pairs matching the hashes in ``features``."""
        prefilter = np.zeros(1 << FILTER_BITS, bool)
        matches = []
        prefilter[features >> FEATURE_HASH_BITS - FILTER_BITS] = True
        for word_indices, hashes in self.cues():
            candidates = np.flatnonzero(
                prefilter[hashes >> FEATURE_HASH_BITS - FILTER_BITS]
            )
            feature_indices = np.minimum(
                np.searchsorted(features, hashes[candidates]), len(features) - 1
            )
            is_match = features[feature_indices] == hashes[candidates]
            matches.append(
                find_segment_indices(
                    self.words.doc_offsets, word_indices[candidates[is_match]]
                )
                * len(features)
                + feature_indices[is_match]
            )
        return np.divmod(
            run_length_encode(np.sort(np.concatenate(matches)))[0],
            max(len(features), 1),
        )


def _build_bags(
    doc_offsets: np.ndarray, sentence_indices: np.ndarray, cues: np.ndarray
) -> tuple[Bags, np.ndarray]:
    """Return one bag per document and the matched sentence indices, given sorted (sentence, feature) pairs."""
    matched_sentences, offsets = run_length_encode(sentence_indices)
    return (
        Bags(
            np.diff(doc_offsets),
            find_segment_indices(doc_offsets, matched_sentences),
            owners(offsets),
            cues,
        ),
        matched_sentences,
    )


def _count_features(batch: pa.RecordBatch) -> Columns:
    """Count the sentences in a batch that contain each feature, both overall and within toxic documents."""
    sentences = _Sentences.of(Texts.from_arrow(batch))
    is_toxic = batch["toxic"].to_numpy()[owners(sentences.doc_offsets)]
    word_to_sentence = owners(sentences.words.doc_offsets)
    counts = [([_EVERY_SENTENCE], [len(is_toxic)], [is_toxic.sum()])]
    for word_indices, hashes in sentences.cues():
        hashes, order = sort_with_indices(hashes)
        sentence_indices = word_to_sentence[word_indices[order]]
        is_first = (np.diff(hashes, prepend=-1) != 0) | (
            np.diff(sentence_indices, prepend=-1) != 0
        )
        features, offsets = run_length_encode(hashes[is_first])
        counts.append(
            (
                features,
                np.diff(offsets),
                np.diff(
                    sizes_to_offsets(is_toxic[sentence_indices[is_first]])[offsets]
                ),
            )
        )
    return dict(zip(("cue", "holders", "toxic"), map(np.concatenate, zip(*counts))))


def _select_features(
    labelled_docs: DataFrame, max_features: int
) -> dict[str, np.ndarray]:
    """Select the features most associated with toxic documents by G-test (``evidence``), sorted by ``cue``."""
    counts = map_batches(
        labelled_docs, _count_features, "cue long, holders int, toxic int", "toxic"
    )
    counts = counts.groupBy("cue").agg(
        F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic")
    )
    counts = stored(counts.filter("toxic > 0"), "cue-counts")
    _, total, total_toxic = counts.filter(F.col("cue") == _EVERY_SENTENCE).first() or (
        None,
        0,
        0,
    )
    freq = F.col("holders").cast("double")
    toxic_freq = F.col("toxic").cast("double")
    alt_log_likelihood = _log_likelihood(toxic_freq, freq) + _log_likelihood(
        total_toxic - toxic_freq, total - freq
    )
    g_statistic = 2 * (
        alt_log_likelihood - _log_likelihood(F.lit(total_toxic), F.lit(total))
    )
    high_lift = counts.filter(
        toxic_freq * (total - total_toxic)
        >= MIN_LIFT * total_toxic * (freq - toxic_freq)
    )
    significant = high_lift.select("cue", g_statistic.alias("evidence")).filter(
        F.col("evidence") >= MIN_EVIDENCE
    )
    top_features = (
        significant.orderBy(F.desc("evidence"), "cue")
        .limit(max_features)
        .toArrow()
        .sort_by("cue")
    )
    return {name: top_features[name].to_numpy() for name in top_features.column_names}


def _log_likelihood(toxic: Column, total: Column) -> Column:
    """Return the maximized Bernoulli log-likelihood of ``toxic`` positive labels out of ``total``."""
    return sum(
        F.when(count > 0, count * F.log(count / total)).otherwise(0.0)
        for count in (toxic, total - toxic)
    )


def _featurize_batch(cues: dict[str, np.ndarray], batch: pa.RecordBatch) -> Columns:
    sentences = _Sentences.of(Texts.from_arrow(batch))
    sentence_indices, feature_indices = sentences.find(cues["cue"])
    offsets = np.searchsorted(sentence_indices, sentences.doc_offsets)
    return {
        "doc_id": batch["doc_id"],
        "toxic": batch["toxic"],
        "size": np.diff(sentences.doc_offsets),
        "sentences": to_list_array(
            sentence_indices - sentences.doc_offsets[owners(offsets)], offsets
        ),
        "cues": to_list_array(feature_indices, offsets),
    }


def _score_texts(
    cues: np.ndarray, model: NoisyOr, threshold: float, texts: Texts
) -> Columns:
    sentences = _Sentences.of(texts)
    bags, matched_sentences = _build_bags(sentences.doc_offsets, *sentences.find(cues))
    doc_scores = model.bag_scores(bags)
    sentence_scores = sigmoid(model.logits(bags))
    max_scores = np.zeros(len(doc_scores))
    np.maximum.at(max_scores, bags.owners, sentence_scores)
    is_offending = (doc_scores[bags.owners] >= threshold) & (
        sentence_scores >= np.minimum(max_scores, threshold)[bags.owners]
    )

    doc_indices = bags.owners[is_offending]
    sentence_indices = matched_sentences[is_offending]
    starts = sentences.starts[sentence_indices]
    ends = sentences.ends[sentence_indices]
    excerpts = pa.array(
        [
            str(texts.data[start:end], "utf-8", "replace")
            for start, end in zip(starts, ends)
        ],
        pa.string(),
    )
    fields = [
        starts - texts.starts[doc_indices],
        ends - texts.starts[doc_indices],
        sentence_scores[is_offending],
        excerpts,
    ]
    offending = pa.StructArray.from_arrays(fields, ["start", "end", "score", "text"])
    return {
        "doc_id": texts.ids,
        "score": doc_scores,
        "n_sentences": bags.sizes,
        "offending": to_list_array(
            offending,
            sizes_to_offsets(np.bincount(doc_indices, minlength=len(doc_scores))),
        ),
    }
