"""Perplexity scoring with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Texts are split on ASCII whitespace, with A-Z lower-cased and one end token appended per text. The context of a
text's first words is padded with start tokens. No n-grams are pruned.

    P(w | h) = (count(hw) - D(count(hw)) + freed(h) * P(w | h without its first word)) / total(h)

`count` is the n-gram frequency at the highest order, and the continuation count (number of distinct preceding
words) at lower orders. `total` and `freed` sum `count` and its discount D over all n-grams that extend the context.

Orders are counted from highest to lowest, with one pass over the texts per order. Each occurrence of an n-gram with
frequency k adds 1/k of that n-gram's total contribution to its prefix and suffix. As a result, only hashes are
shuffled, and no task has to collect all successors of a frequent word.
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.filesystem import Location
from starloom.llm.batches import TokenizedTexts, hash_strings, per_text, text_or_empty
from starloom.llm.hash_arrays import ShardedHashTable, KeyedSums, aggregate_to_shards
from starloom.scratch import scratch_folder
from starloom.session import task_count

SEEN, COUNT, TOTAL, FREED = range(4)
START, END = np.uint64(1), np.uint64(2)
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too regular to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
TEXT_BYTES_PER_SHARD = 6 << 20
METADATA_FILE = "model.json"
SCORE_SCHEMA = (
    "struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double>"
)


@dataclass(frozen=True)
class NgramOrder:
    """Statistics (SEEN, COUNT, TOTAL, FREED) and count discounts for all n-grams of one order."""

    table: ShardedHashTable
    discounts: tuple[float, float, float]

    def discount(self, counts: np.ndarray) -> np.ndarray:
        return np.array([0.0, *self.discounts])[np.minimum(counts, 3).astype(np.intp)]


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model with its `orders`, from unigrams upward, and aggregate unigram statistics."""

    orders: tuple[NgramOrder, ...]
    train_tokens: int
    vocabulary: int
    total: float
    freed: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` (the log10 probability of the text) and `perplexity` columns without a shuffle.

        Also adds `n_tokens`, `n_known` (tokens seen in training) and `base_score`, the log10 probability under an
        add-one smoothed unigram baseline. An empty text consists of just the end token. All out-of-vocabulary words
        are treated as one token, so a model trained on an empty corpus assigns probability 1 to every text.
        """
        scores = per_text(self._score_texts, SCORE_SCHEMA)
        columns = {
            name: scores[name]
            for name in ("n_tokens", "n_known", "base_score", "score")
        }
        return docs.withColumns(
            {
                **columns,
                "perplexity": F.pow(10.0, -scores["score"] / scores["n_tokens"]),
            }
        )

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        stream = _TokenStream(texts)
        probability = np.full(len(stream.real), 1 / (self.vocabulary + 1))
        total = np.full_like(probability, self.total)
        discount_mass = self.freed
        for order, keys in zip(self.orders, stream.ngrams(len(self.orders))):
            rows = order.table.lookup(keys)
            if order is self.orders[0]:
                unigram_freq = rows[stream.real, SEEN]
            count = np.rint(rows[stream.real, COUNT])
            np.divide(
                count - order.discount(count) + discount_mass * probability,
                total,
                out=probability,
                where=total > 0,
            )
            if order is not self.orders[-1]:
                total = np.rint(rows[stream.real - 1, TOTAL])
                discount_mass = rows[stream.real - 1, FREED]
        baseline = (unigram_freq + 1) / (self.train_tokens + self.vocabulary + 1)
        n_known = stream.sums((unigram_freq > 0).astype(np.int64))
        fields = [
            stream.sizes,
            n_known,
            stream.sums(np.log10(baseline)),
            stream.sums(np.log10(probability)),
        ]
        return pa.StructArray.from_arrays(
            fields, ["n_tokens", "n_known", "base_score", "score"]
        )


def train_language_model(
    docs: DataFrame, order: int = 3, folder: str | None = None
) -> LanguageModel:
    """Train a model and save it to a new folder (scratch by default), which every executor must be able to access."""
    if order < 1:
        raise ValueError("a model's order is at least 1")
    spark = docs.sparkSession
    model_dir = Location(spark, folder) if folder else scratch_folder(spark, "ngrams")
    if (model_dir / METADATA_FILE).exists():
        raise FileExistsError(f"{model_dir} holds a model already")
    text_bytes = docs.select(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0
    n_shards = max(task_count(spark), math.ceil(text_bytes / TEXT_BYTES_PER_SHARD))
    orders, above = [], None
    for length in range(order, 0, -1):
        # Statistics of an n-gram that occurs once. Unigram frequencies can exceed the exact integer range of float32.
        singleton_row = np.array(
            [1, 1, 1, above.discounts[0]] if above else [1, 1],
            "float32" if length > 1 else "float64",
        )
        order_dir = model_dir / f"order{length}-{uuid.uuid4().hex}"
        table, stats = aggregate_to_shards(
            docs,
            partial(_ngram_contributions, length, above),
            _compute_count_stats,
            singleton_row,
            order_dir,
            n_shards,
        )
        n_occurrences, total, n_distinct, *counts_of_counts = stats
        above = NgramOrder(table, estimate_discounts(*counts_of_counts))
        orders.insert(0, above)
    discount_mass = float(
        np.dot(
            above.discounts,
            [*counts_of_counts[:2], n_distinct - sum(counts_of_counts[:2])],
        )
    )
    model = LanguageModel(
        tuple(orders), round(n_occurrences), round(n_distinct), total, discount_mass
    )
    (model_dir / METADATA_FILE).write_text(
        json.dumps({**vars(model), "orders": [*map(_serialize_order, orders)]})
    )
    return model


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a model saved by `train_language_model`."""
    model_dir = Location(spark, folder)
    metadata = json.loads((model_dir / METADATA_FILE).read_text())
    orders = []
    for order in metadata.pop("orders"):
        singleton_row = np.array(order["usual"], order["type"])
        table = ShardedHashTable(
            (model_dir / order["name"]).qualified(), order["shards"], singleton_row
        )
        orders.append(NgramOrder(table.offered(spark), tuple(order["discounts"])))
    return LanguageModel(tuple(orders), **metadata)


def estimate_discounts(*counts_of_counts: float) -> tuple[float, float, float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts of 1, 2, 3 and 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = tuple(
        k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


class _TokenStream:
    """Concatenated token hashes, with START and END around each text. `real` indexes all non-START positions."""

    def __init__(self, texts: pa.Array) -> None:
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        self.sizes = words.sums() + 1
        self.starts = np.cumsum(self.sizes + 1) - self.sizes - 1
        self.tokens = np.full(len(words.index) + 2 * len(texts), END)
        self.tokens[self.starts] = START
        self.tokens[np.arange(len(words.index)) + 2 * words.owner + 1] = hash_strings(
            words.distinct
        )[words.index]
        self.real = np.delete(np.arange(len(self.tokens)), self.starts)

    def ngrams(self, order: int) -> list[np.ndarray]:
        """Return the hash of the n-gram ending at each position, for each length up to `order`."""
        keys = [self.tokens]
        while len(keys) < order:
            keys.append(_mix64(_mix64(np.roll(keys[-1], 1)) + self.tokens))
            keys[-1][self.starts] = START
        return keys

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` per text, given one value per non-START token."""
        return np.add.reduceat(values, np.cumsum(self.sizes) - self.sizes)


def _ngram_contributions(
    length: int, above: NgramOrder | None, texts: pa.Array
) -> KeyedSums:
    """Compute each position's contribution to the n-gram ending there. Start tokens serve only as context."""
    stream = _TokenStream(texts)
    keys = stream.ngrams(length + bool(above))
    columns = np.zeros((4 if above else 2, len(stream.tokens)))
    columns[SEEN, stream.real] = columns[COUNT, stream.real] = 1
    if above:
        higher_order_rows = above.table.lookup(keys[length][stream.real])
        weight = 1 / higher_order_rows[:, SEEN].astype(np.float64)
        count = np.rint(higher_order_rows[:, COUNT])
        columns[COUNT, stream.real] = weight
        columns[TOTAL, stream.real - 1] = weight * count
        columns[FREED, stream.real - 1] = weight * above.discount(count)
    return keys[length - 1], columns.T


def _compute_count_stats(rows: np.ndarray) -> np.ndarray:
    """Return total occurrences, the sum of counts, the number of distinct n-grams and the counts of counts 1 to 4."""
    count = np.rint(rows[:, COUNT])
    counts_of_counts = [np.count_nonzero(count == k) for k in (1, 2, 3, 4)]
    return np.array(
        [rows[:, SEEN].sum(), count.sum(), np.count_nonzero(count), *counts_of_counts]
    )


def _mix64(keys: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers, using the MurmurHash3 finaliser constants."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(factor)
    return keys ^ (keys >> np.uint64(33))


def _serialize_order(order: NgramOrder) -> dict:
    table = order.table
    return {
        "name": table.folder.rpartition("/")[2],
        "shards": table.shards,
        "usual": table.usual.tolist(),
        "type": table.usual.dtype.name,
        "discounts": order.discounts,
    }
