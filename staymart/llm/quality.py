"""Score document quality with a factorisation machine.

The features are hashed words, structural text statistics and hashed metadata. The model has a
fixed size and is trained on a bounded sample of labelled documents, so scoring takes a single
scan with no shuffle.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm.factorisation_machine import (
    FactorisationMachine,
    Features,
    TrainingConfig,
)
from staymart.llm.words import (
    WHITESPACE_TRANSLATION,
    TokenizedTexts,
    lengths_to_offsets,
    split_words,
    texts_to_bytes,
)
from staymart.llm.workers import Columns, split_batch, map_blocks, ship_library

MAX_TRAINING_ROWS = 10_000

# Byte classes whose frequencies are features. Two extra classes cover other ASCII and non-ASCII.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:'\"()-",
    "!?",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 2
_BYTE_TO_CLASS = bytes(
    next(
        (i for i, chars in enumerate(_BYTE_CLASSES) if chr(code) in chars),
        _NUM_BYTE_CLASSES - 2,
    )
    for code in range(128)
).ljust(256, bytes([_NUM_BYTE_CLASSES - 1]))
_NUM_DENSE_FEATURES = _NUM_BYTE_CLASSES + 5


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the metadata columns it was trained with."""

    machine: FactorisationMachine
    metadata: Sequence[Column | str]


def text_metadata(text_col: str = "text") -> list[Column]:
    """Return metadata columns available for any document: a log2 length bucket and an ASCII flag."""
    text = F.coalesce(text_col, F.lit(""))
    return [F.floor(F.log2(F.length(text) + 1)), F.length(text) == F.octet_length(text)]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    max_training_rows: int = MAX_TRAINING_ROWS,
    training: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit a binary classifier on up to `max_training_rows` labelled documents, sampled by id hash.

    `metadata` lists columns of `documents` to use as categorical features; null is its own category.
    Labels other than 0 and 1, and labels with no matching document, are ignored. Duplicate ids are
    merged into one example with their mean label and minimum text. If there are no examples, the
    model predicts the prior from `training` for every text.
    """
    label = F.col(label_col).cast("double")
    inputs = documents.select(
        F.col(id_col).cast("long"), *_model_input_columns(metadata, text_col)
    )
    inputs = inputs.toDF("id", "text", "metadata")
    sampled_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(F.col(id_col).cast("long").alias("id"))
        .agg(F.avg(label).alias("label"))
        .join(inputs, "id", "left_semi")
        .orderBy(F.xxhash64("id"))
        .limit(max_training_rows)
    )
    examples = (
        inputs.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.min(F.struct("text", "metadata")).alias("least"))
        .select("id", "label", "least.*")
    )
    sample = map_blocks(
        examples,
        partial(_build_training_rows, slots=training.slots),
        "id long, label double, dense array<double>, slots array<int>, values array<float>",
    ).toArrow()
    sample = sample.sort_by("id")
    dense, slots, values = (
        pc.list_flatten(sample[name]).to_numpy() for name in sample.column_names[2:]
    )
    offsets = lengths_to_offsets(pc.list_value_length(sample["slots"]).to_numpy())
    features = Features(dense.reshape(-1, _NUM_DENSE_FEATURES), offsets, slots, values)
    machine = FactorisationMachine(features, sample["label"].to_numpy(), training)
    return QualityModel(machine, metadata)


def quality_score(
    spark: SparkSession, model: QualityModel, text_col: str = "text"
) -> Column:
    """Return a column with the probability of label 1, predicted from the full text and metadata.

    Null text is scored as an empty string. Identical text and metadata produce the same score.
    """
    ship_library(spark)
    model_bc = spark.sparkContext.broadcast(model.machine)

    @F.arrow_udf("double")
    def probability(text: pa.Array, metadata: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": text, "metadata": metadata})
        slots = model_bc.value.sparse.shape[1]
        scores = [
            model_bc.value.probabilities(_extract_features(b, slots))
            for b in split_batch(batch)
        ]
        return pa.array(np.concatenate([[], *scores]))

    return probability(*_model_input_columns(model.metadata, text_col))


def _model_input_columns(
    metadata: Sequence[Column | str], text_col: str
) -> tuple[Column, Column]:
    """Return the model inputs: the text and an array with one hash per metadata field."""
    hashes = [F.xxhash64(F.lit(i), column) for i, column in enumerate(metadata)]
    return F.coalesce(text_col, F.lit("")), F.array(*hashes).cast("array<long>")


def _build_training_rows(block: pa.RecordBatch, slots: int) -> Iterator[Columns]:
    features = _extract_features(block, slots)
    yield {
        "id": block["id"],
        "label": block["label"],
        "dense": features.dense.tolist(),
        "slots": pa.ListArray.from_arrays(features.bounds, features.slots),
        "values": pa.ListArray.from_arrays(features.bounds, features.values),
    }


def _extract_features(block: pa.RecordBatch, slots: int) -> Features:
    """Extract dense text statistics and hashed sparse features.

    A word's value is the square root of its relative term frequency; a metadata field's value is 1.
    """
    words = split_words(block["text"], WHITESPACE_TRANSLATION)
    hashes = words.hashes().view(np.int64)
    flat_indices, term_counts = np.unique(
        words.owners * slots + hashes % slots, return_counts=True
    )
    row_indices, word_slots = np.divmod(flat_indices, slots)
    metadata_slots = block["metadata"].flatten().to_numpy() % slots
    fields_per_row = len(metadata_slots) // len(block)
    offsets = np.searchsorted(row_indices, np.arange(len(block) + 1))
    insert_positions = np.repeat(offsets[1:], fields_per_row)
    return Features(
        np.column_stack(
            [_byte_class_features(block["text"]), *_word_statistics(words, hashes)]
        ),
        offsets + fields_per_row * np.arange(len(block) + 1),
        np.insert(word_slots, insert_positions, metadata_slots),
        np.insert(
            np.sqrt(term_counts / words.counts[row_indices]), insert_positions, 1
        ),
    )


def _byte_class_features(texts: pa.Array) -> np.ndarray:
    """Return the square root of each byte class's relative frequency in each text."""
    data, offsets = texts_to_bytes(texts)
    class_ids = np.frombuffer(data.translate(_BYTE_TO_CLASS), np.uint8)
    counts = [
        np.bincount(class_ids[a:b], minlength=_NUM_BYTE_CLASSES)
        for a, b in pairwise(offsets)
    ]
    return np.sqrt(counts / np.maximum(np.diff(offsets), 1)[:, None])


def _word_statistics(words: TokenizedTexts, hashes: np.ndarray) -> list[np.ndarray]:
    """Return each text's log word count and repetition ratios.

    The ratios cover consecutive repeated words, then duplicate unigrams, bigrams and trigrams.
    """
    num_texts = len(words.counts)
    word_counts = np.maximum(words.counts, 1)
    is_consecutive_repeat = (hashes[1:] == hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    repeat_counts = [
        np.bincount(words.owners[1:][is_consecutive_repeat], minlength=num_texts)
    ]
    # Pack the row index into the high bits of each phrase hash, so one sort covers all texts.
    shift = 63 - num_texts.bit_length()
    phrase_hashes = hashes
    for length in (1, 2, 3):
        row_indices = words.owners[: len(phrase_hashes)]
        is_within_text = row_indices == words.owners[length - 1 :]
        keys = np.sort(
            (row_indices << shift | phrase_hashes & ((1 << shift) - 1))[is_within_text]
        )
        repeat_counts.append(
            np.bincount(keys[1:][keys[1:] == keys[:-1]] >> shift, minlength=num_texts)
        )
        phrase_hashes = phrase_hashes[:-1] * 31 + hashes[length:]
    return [np.log1p(words.counts), *(count / word_counts for count in repeat_counts)]
