"""Quality rules: plain counts for texts that are too short or repeat themselves, and a
two classifiers for the rest, of good and of toxic texts.

A classifier is a logistic regression on hashed words, word pairs and four-character
sequences. It is trained on a bounded sample of labelled texts, its probabilities are calibrated on
labelled texts that it has not seen, and it scores Arrow batches with two weight tables of a
fixed size. A text is kept from a fixed probability of being good on, unless it reaches that
of being toxic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructField, StructType

from flickpick.llm.words import SLICE_BYTES, Words, mixed, slices, split_words, word_hashes
from flickpick.session import ship_package

FEATURES = 1 << 16  # of words, and as many of characters
CHARACTERS = 4
TRAINING_ROWS = 6000
MIN_PROBABILITY = 0.5
MAX_TOXIC = 0.2
FEW_WORDS = 0.5
LABELS = {"quality": 1.0, "toxic": FEW_WORDS}
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
RATED = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
         "base_failed boolean, probability double, toxic double, kept boolean")
SCORE_BYTES = SLICE_BYTES // 4
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass
class Classifier:
    """weights: those of words, then those of characters. scale, shift: the calibration.
    power: that of a text's length by which its counts are divided."""

    weights: np.ndarray
    intercept: float
    scale: float
    shift: float
    power: float


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label: str = "quality",
          rows: int = TRAINING_ROWS, power: float = 1.0) -> Classifier | None:
    """The classifier of one label; see train_all."""
    return train_all(docs, labels, {label: power}, id_column, text_column, rows)[label]


def train_all(docs: DataFrame, labels: DataFrame, powers: dict[str, float], id_column: str = "doc_id", text_column: str = "text",
              rows: int = TRAINING_ROWS) -> dict[str, Classifier | None]:
    """A classifier for each label column in powers, fitted on at most `rows` labelled texts, half of them
    with label 1 if there are enough.

    The labelled ids are taken in the order of a hash. A quarter of them only calibrates.
    Without both kinds of labels there is nothing to learn, and the classifier is None.
    With power 1, features are shares of the text; with FEW_WORDS, a few words tell in long texts too.
    Each sample is bounded, so one task fits each classifier and returns nothing but its weights.
    """
    ship_package(docs.sparkSession)
    some = []
    for name in powers:
        known = labels.select(F.lit(name).alias("name"), F.col(id_column).alias("id"), (F.col(name) == 1).cast("double").alias("label")).dropna().distinct()
        some += [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(rows // 2) for k in (0, 1)]
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(reduce(DataFrame.unionByName, some)), "id")

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SCORE_BYTES):
            words, names = split_words(part.column("text")), part.column("name").to_pylist()
            places, values = zip(*_vectors(words, [powers[name] for name in names]))
            yield pa.RecordBatch.from_arrays([part.column("name"), part.column("label"), part.column("part"), pa.array(places, pa.list_(pa.int32())),
                                              pa.array(values, pa.list_(pa.float32()))], names=["name", "label", "part", "places", "values"])

    vectors = (texts.select("name", "label", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(4)).alias("part"), "text")
               .mapInArrow(fold, "name string, label double, part long, places array<int>, values array<float>"))
    fitted = vectors.groupBy("name").applyInArrow(_fit, "name string, weights binary, intercept double, scale double, shift double").collect()
    found = {r.name: Classifier(np.frombuffer(r.weights, np.float32), r.intercept, r.scale, r.shift, powers[r.name]) for r in fitted}
    return {name: found.get(name) for name in powers}


def _fit(sample: pa.Table) -> pa.Table:
    """Weights, intercept and calibration of one classifier; no row without both labels in both parts."""
    label, calibrates = sample.column("label").to_numpy(), sample.column("part").to_numpy() == 0
    found = []
    if all(len(set(label[part])) == 2 for part in (calibrates, ~calibrates)):
        fit = _fit_logistic(*_flat(sample.filter(pa.array(~calibrates))), label[~calibrates], 2 * FEATURES, 1e-4)
        weights, intercept = fit[:-1].astype(np.float32), float(fit[-1])
        places, values, starts = _flat(sample.filter(pa.array(calibrates)))
        margins = np.add.reduceat(weights[places] * values, starts, dtype=np.float64) + intercept
        spread = margins.std() or 1.0
        scale, shift = _fit_logistic(np.zeros(len(margins), np.int32), margins / spread, np.arange(len(margins)), label[calibrates], 1, 1e-3)
        found = [(sample.column("name")[0].as_py(), weights.tobytes(), intercept, float(scale / spread), float(shift))]
    names = {"name": pa.string(), "weights": pa.binary(), "intercept": pa.float64(), "scale": pa.float64(), "shift": pa.float64()}
    return pa.table([pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * 5, names.values())], names=list(names))


def _flat(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and values of all rows one after the other, and where each row starts."""
    places, values = rows.column("places").combine_chunks(), rows.column("values").combine_chunks()
    sizes = pc.list_value_length(places).to_numpy()
    return places.flatten().to_numpy(), values.flatten().to_numpy(), np.concatenate(([0], np.cumsum(sizes)[:-1])).astype(np.int64)


def _fit_logistic(places: np.ndarray, values: np.ndarray, starts: np.ndarray, label: np.ndarray, size: int, penalty: float) -> np.ndarray:
    """The weights and, last, the intercept with the least mean loss and penalty on the weights' squares."""
    sizes = np.diff(np.concatenate((starts, [len(places)])))

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        margin = np.add.reduceat(x[places] * values, starts) + x[-1]
        away = 1 / (1 + np.exp(-np.clip(margin, -500, 500))) - label
        slope = np.append(np.bincount(places, np.repeat(away / len(label), sizes) * values, size) + penalty * x[:-1], away.mean())
        return np.mean(np.logaddexp(0, margin) - label * margin) + penalty / 2 * x[:-1] @ x[:-1], slope

    share = label.mean()
    return minimise(loss, np.append(np.zeros(size), np.log(share / (1 - share))))


def minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, steps: int = 60, memory: int = 10) -> np.ndarray:
    """The minimum of a convex function with its slope, by L-BFGS with halved steps."""
    value, slope = loss(x)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        toward, shares = -slope, []
        for moved, turned in reversed(past):
            shares.append(moved @ toward / (moved @ turned))
            toward = toward - shares[-1] * turned
        toward = toward * (past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]) if past else 1 / max(1e-300, np.linalg.norm(slope)))
        for moved, turned in past:
            toward = toward + (shares.pop() - turned @ toward / (moved @ turned)) * moved
        rate = 1.0
        while (new := loss(x + rate * toward))[0] > value + 1e-4 * rate * (slope @ toward) and rate > 1e-9:
            rate /= 2
        if new[0] >= value:
            break
        moved, turned, gain = rate * toward, new[1] - slope, value - new[0]
        x, (value, slope) = x + moved, new
        if moved @ turned > 0:
            past = [*past[1 - memory:], (moved, turned)]
        if gain < 1e-6 * value:
            break
    return x


def _places(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Feature numbers of words, word pairs and characters in text order; first and last of each row."""
    code, distinct = words.codes()
    hashes = word_hashes(distinct)[code]
    begin, end = words.first[:-1], words.first[1:]
    yield (hashes % np.uint64(FEATURES)).astype(np.int32), begin, end
    yield (mixed(hashes[:-1] * np.uint64(3) + hashes[1:]) % np.uint64(FEATURES)).astype(np.int32), begin, np.maximum(begin, end - 1)
    text = np.frombuffer(words.text.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    count = np.concatenate(([0], np.cumsum((words.text & 0xC0) != 0x80)))[words.starts[words.first]]
    size = max(0, len(text) - CHARACTERS + 1)
    key = sum((text[i:i + size] * np.uint32(k) for i, k in enumerate((0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F))), np.zeros(size, np.uint32))
    key ^= key >> np.uint32(15)
    yield FEATURES + (key * np.uint32(0x2C1B3C6D) >> np.uint32(16)).astype(np.int32) % FEATURES, count[:-1], np.maximum(count[:-1], count[1:] - CHARACTERS + 1)


def _vectors(words: Words, powers: list[float]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each row's features as numbers and values: ten times the count by the length of its kind to the row's power.

    Rows without any have feature 0 with value 0."""
    kinds = list(_places(words))
    for row in range(len(words.first) - 1):
        places = [place[begin[row]:end[row]] for place, begin, end in kinds]
        found, at = np.unique(np.concatenate(places), return_inverse=True)
        if not len(found):
            yield np.zeros(1, np.int32), np.zeros(1)
            continue
        yield found, np.bincount(at, weights=np.concatenate([np.full(len(p), 10 / max(1, len(p)) ** powers[row]) for p in places]), minlength=len(found))


def _probabilities(words: Words, models: list[Classifier]) -> list[np.ndarray]:
    """Each model's probabilities of label 1."""
    totals = [np.full(len(words.first) - 1, m.intercept) for m in models]
    for place, begin, end in _places(words) if models else ():
        for model, total in zip(models, totals):
            sums = np.concatenate(([0], np.cumsum(model.weights[place], dtype=np.float64)))
            total += 10 * (sums[end] - sums[begin]) / np.maximum(1, end - begin) ** model.power
    return [1 / (1 + np.exp(-np.clip(m.scale * total + m.shift, -500, 500))) for m, total in zip(models, totals)]


def rate(docs: DataFrame, model: Classifier | None, text_column: str = "text", min_probability: float = MIN_PROBABILITY,
         toxic: Classifier | None = None, max_toxic: float = MAX_TOXIC) -> DataFrame:
    """docs with a column rated, which replaces an existing one:

    n_words, word_chars, n_symbols; n_dup_lines, lines with a word that repeat an earlier one;
    n_repeat_words, words in three-word windows that the text has at least twice; base_failed,
    for fewer than MIN_WORDS words or more than MAX_REPEATED_PERCENT of them repeated;
    probability, that the text is good (1 without a model); toxic, the probability that it is
    toxic (0 without a model); kept.
    Null and empty texts have no words and fail.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((model, toxic))
    kept = [c for c in docs.columns if c != "rated"]
    schema = StructType([*docs.select(kept).schema.fields, StructField("rated", StructType.fromDDL(RATED))])

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column, SCORE_BYTES):
            texts = part.column(text_column)
            words = split_words(texts)
            counts = _counts(words)
            failed = (words.counts < MIN_WORDS) | (100 * counts[2] > MAX_REPEATED_PERCENT * words.counts)
            known = iter(_probabilities(words, [m for m in shared.value if m]))
            good, bad = (next(known) if m else np.full(len(part), without) for m, without in zip(shared.value, (1.0, 0.0)))
            columns = [words.counts, *counts[:2], _repeated_lines(texts), counts[2], failed, good, bad,
                       ~failed & (good >= min_probability) & (bad < max_toxic)]
            rated = pa.StructArray.from_arrays([pa.array(c) for c in columns], names=[f.name for f in schema["rated"].dataType])
            yield pa.RecordBatch.from_arrays([*part.columns, rated], names=[*part.schema.names, "rated"])

    return docs.select(kept).mapInArrow(fold, schema)


def _counts(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters in words, symbols, and words in repeated three-word windows, by row."""
    bounds = words.starts[words.first]
    by_row = lambda mask, at: np.diff(np.concatenate(([0], np.cumsum(mask)))[at])
    characters = by_row(((words.text & 0xC0) != 0x80) & (words.text != 32), bounds)
    symbols = by_row(SYMBOLS[words.text], bounds)
    repeated = np.zeros(len(words.starts) - 1, bool)
    if len(repeated) >= 3:
        code, distinct = words.codes()
        code, row = code.astype(np.int64), words.rows()
        pair = pd.factorize(code[:-1] * len(distinct) + code[1:])[0]
        window = pd.factorize(pair[:-1] * len(distinct) + code[2:])[0]
        inside = np.flatnonzero(row[:-2] == row[2:])
        own = pd.factorize(window[inside] * len(words.first) + row[inside])[0]
        again = inside[np.bincount(own)[own] > 1] if len(own) else inside
        for i in range(3):
            repeated[again + i] = True
    return characters, symbols, by_row(repeated, words.first)


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    row, flat = pc.list_parent_indices(lines).to_numpy(), pc.list_flatten(lines).dictionary_encode()
    worded = pc.binary_length(pc.ascii_trim_whitespace(flat.dictionary)).to_numpy() > 0
    line = flat.indices.to_numpy()
    row, line = row[worded[line]], line[worded[line]]
    once = np.unique(row * max(1, len(worded)) + line) // max(1, len(worded))
    return np.bincount(row, minlength=len(texts)) - np.bincount(once, minlength=len(texts))


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    models = train_all(docs, labels, LABELS)
    rated = rate(docs.select("doc_id", "text"), models["quality"], toxic=models["toxic"])
    verdict = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability", "toxic"]
    return rated.select("doc_id", *[f"rated.{c}" for c in verdict])
