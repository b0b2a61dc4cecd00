"""Score texts with an n-gram language model whose counts are stored in log-frequency Bloom filters.

A text is tokenized into words, with A-Z lowercased, followed by one end token. Unigrams are counted exactly,
keyed by 64-bit hashes. Higher-order n-grams are too numerous for that, and take about two bytes each in the
filters from ``count_codes``. The filters are broadcast up to a size limit; see ``sharded_counts`` for the rest.

A token's base probability is its unigram frequency with add-one-half smoothing. This is interpolated with
the estimate from each longer context, giving more weight to more frequent contexts. An n-gram's count is
capped at the counts of its prefix and suffix (n-1)-grams, which corrects many Bloom filter overestimates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    size,
    zeroifnull,
)

from leafline.llm.batches import (
    HASH_INCREMENT,
    mix64,
    lengths_to_offsets,
    slice_batches,
)
from leafline.llm.count_codes import ExactCounts, LogFrequencyFilter
from leafline.llm.documents import quoted_col
from leafline.llm.frames import stored, work_tables
from leafline.llm.sharded_counts import (
    LOOKUP_RESULT_SCHEMA,
    ShardHeads,
    ShardedCounts,
    count_keys,
)

_BLOCK_BYTES = 4 << 20
_BROADCAST_BYTES = 16 << 20
_SHARD_TOKENS = 2_000_000
# Small enough that the intermediate arrays used for hashing fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 13
# Words are never empty, so the empty string is a safe sentinel for the end token.
_END_TOKEN = b""
_START_KEY = np.uint64(1)

# A block's ``tokens`` are indices into its own ``vocabulary`` of word hashes; ``lengths`` is the token count per text.
_BLOCK_SCHEMA = "doc_ids array<long>, lengths array<long>, n_tokens long, vocabulary binary, tokens binary"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class Smoothing:
    """Interpolation settings. A context seen n times has weight ``most_weight * n / (n + half_count)``."""

    most_weight: float = 0.4
    half_count: float = 1.0

    def __post_init__(self) -> None:
        if not 0 <= self.most_weight < 1 or self.half_count <= 0:
            raise ValueError(
                "most_weight must be at least 0 and below 1, and half_count positive"
            )

    def mix(
        self,
        lower_order_probs: np.ndarray,
        counts: np.ndarray,
        context_counts: np.ndarray,
    ) -> np.ndarray:
        return lower_order_probs + self.most_weight * (
            counts - context_counts * lower_order_probs
        ) / (context_counts + self.half_count)


@dataclass(frozen=True)
class NgramModel:
    """N-gram counts from ``n_texts`` texts. ``counts`` has one entry per order: unigrams, bigrams and so on."""

    counts: Sequence[ShardedCounts]
    n_texts: int

    @property
    def n_tokens(self) -> int:
        return self.counts[0].total

    @property
    def vocabulary_size(self) -> int:
        return self.counts[0].distinct


def fit_ngram_model(
    docs: DataFrame,
    order: int = 3,
    *,
    quantised: LogFrequencyFilter = LogFrequencyFilter(),
    broadcast_bytes: int = _BROADCAST_BYTES,
    shard_tokens: int = _SHARD_TOKENS,
    text_col: str = "text",
) -> NgramModel:
    """Count all n-grams of up to ``order`` tokens in each full text. There is no pruning, so the model grows with them.

    At most ``broadcast_bytes`` are broadcast per n-gram order, and each task counts about ``shard_tokens``
    tokens. Null texts are treated as empty, duplicate rows are counted again, and other columns are ignored.
    Empty input produces a model with an empty vocabulary that assigns probability 1 to every token.
    """
    fit = _make_fitter(order, quantised, broadcast_bytes, shard_tokens)
    with work_tables(docs.sparkSession) as materialize:
        return fit(materialize(_tokenize_to_blocks(docs, lit(None), text_col)))


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    smoothing: Smoothing = Smoothing(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, the log10 probability of its full text as ``score``, and its ``perplexity``.

    ``n_tokens`` is the token count and ``n_known`` the in-vocabulary token count. ``base_score`` is the
    unigram score. A null or blank text contains only the end token. Rows are scored independently, so null ids
    and duplicate rows need no special handling, and empty input returns no rows. Other columns are ignored.
    A very long text needs about 30 times its size in memory on a single worker.
    """
    with work_tables(docs.sparkSession) as materialize:
        return _score_blocks(
            materialize(_tokenize_to_blocks(docs, quoted_col(id_col), text_col)),
            model,
            smoothing,
        )


def fit_and_score(
    training: DataFrame,
    held_out: DataFrame,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    *,
    quantised: LogFrequencyFilter = LogFrequencyFilter(),
    broadcast_bytes: int = _BROADCAST_BYTES,
    shard_tokens: int = _SHARD_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[NgramModel, DataFrame]:
    """Run ``fit_ngram_model`` on ``training`` and ``score_texts`` on both inputs, tokenizing each text only once."""
    fit = _make_fitter(order, quantised, broadcast_bytes, shard_tokens)
    with work_tables(training.sparkSession) as materialize:
        training_blocks, held_out_blocks = (
            materialize(_tokenize_to_blocks(docs, quoted_col(id_col), text_col))
            for docs in (training, held_out)
        )
        model = fit(training_blocks)
        return model, _score_blocks(
            training_blocks.union(held_out_blocks.withColumn("lot", -1 - col("lot"))),
            model,
            smoothing,
        )


def _make_fitter(
    order: int, quantised: LogFrequencyFilter, broadcast_bytes: int, shard_tokens: int
) -> Callable[[DataFrame], NgramModel]:
    """Return a function that fits a model on token blocks. Settings are validated before any text is read."""
    if order < 1 or shard_tokens < 1:
        raise ValueError("order and shard_tokens must be positive")

    def fit(blocks: DataFrame) -> NgramModel:
        n_tokens, n_texts = _count_tokens_and_texts(blocks)
        counts = [
            count_keys(
                blocks,
                partial(_get_ngram_keys, length),
                n_tokens,
                encoding,
                shard_tokens,
                broadcast_bytes,
            )
            for length, encoding in enumerate(
                [ExactCounts(), *[quantised] * (order - 1)], start=1
            )
        ]
        return NgramModel(counts, n_texts)

    return fit


def _score_blocks(
    blocks: DataFrame, model: NgramModel, smoothing: Smoothing
) -> DataFrame:
    spark = blocks.sparkSession
    mass = model.n_tokens + 0.5 * (model.vocabulary_size + 1)
    score_block = partial(
        _scores,
        [counts.heads for counts in model.counts],
        model.n_texts,
        mass,
        smoothing,
    )
    with work_tables(spark) as materialize:
        n_tokens, _ = _count_tokens_and_texts(blocks)
        lookups_by_order = (
            materialize(
                counts.answers(blocks, partial(_get_ngram_keys, length), n_tokens)
            ).withColumn("length", lit(length))
            for length, counts in enumerate(model.counts, start=1)
            if not counts.is_all_broadcast
        )
        lookups = reduce(
            DataFrame.union,
            lookups_by_order,
            spark.createDataFrame([], f"{LOOKUP_RESULT_SCHEMA}, length int").limit(0),
        )
        cogrouped = blocks.groupBy("lot").cogroup(lookups.groupBy("lot"))
        scores = stored(
            cogrouped.applyInArrow(
                lambda lot, block_lookups: score_block(lot, block_lookups),
                _SCORES_SCHEMA,
            )
        )
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def _tokenize_to_blocks(docs: DataFrame, doc_id: Column, text_col: str) -> DataFrame:
    """Tokenize texts into blocks identified by ``lot``. Materialize the result, as these ids are nondeterministic."""
    texts = docs.select(
        doc_id.cast("long").alias("doc_id"),
        quoted_col(text_col).cast("string").alias("text"),
    )
    blocks = texts.mapInArrow(
        lambda batches: map(
            _encode_block, slice_batches(batches, "text", _BLOCK_BYTES)
        ),
        _BLOCK_SCHEMA,
    )
    return blocks.withColumn("lot", monotonically_increasing_id())


def _count_tokens_and_texts(blocks: DataFrame) -> tuple[int, int]:
    """Return the total number of tokens and the number of texts."""
    return tuple(
        blocks.agg(
            zeroifnull(F.sum("n_tokens")), zeroifnull(F.sum(size("lengths")))
        ).first()
    )


def _encode_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(batch["text"]))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    n_words = word_lists.value_lengths().fill_null(0)
    vocabulary = [*words.dictionary.to_numpy(zero_copy_only=False), _END_TOKEN]
    tokens = np.insert(
        words.indices.to_numpy(),
        lengths_to_offsets(n_words.to_numpy())[1:],
        len(vocabulary) - 1,
    )
    # Split into byte planes: the high bytes of small integers compress well when stored contiguously.
    byte_planes = tokens.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "lengths": pa.ListArray.from_arrays(
                [0, len(batch)], n_words.to_numpy().astype(np.int64) + 1
            ),
            "n_tokens": [len(tokens)],
            "vocabulary": [
                np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), "<u8").tobytes()
            ],
            "tokens": [zstandard.compress(byte_planes, 1)],
        }
    )


def _text_starts(lot: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the token offset at which each text in the block starts."""
    return lengths_to_offsets(lot["lengths"][0].values.to_numpy())[:-1]


def _lag_within_text(
    values: np.ndarray, starts: np.ndarray, fill_value: float
) -> np.ndarray:
    """Return the previous token's value for each token, or ``fill_value`` at the start of a text."""
    shifted = np.roll(values, 1)
    shifted[starts] = fill_value
    return shifted


def _iter_ngram_keys(lot: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
    """Yield the keys of the n-grams ending at each token, for n = 1, 2 and so on. N-grams never span texts."""
    byte_planes = np.frombuffer(
        zstandard.decompress(lot["tokens"][0].as_py()), np.uint8
    ).reshape(4, -1)
    tokens = np.stack(byte_planes, axis=1).view("<u4").ravel()
    keys = word_hashes = np.frombuffer(lot["vocabulary"][0].as_py(), "<u8").take(tokens)
    while True:
        yield keys
        keys = _lag_within_text(keys, _text_starts(lot), _START_KEY)
        for start in range(0, len(keys), _HASH_BATCH_SIZE):
            chunk = slice(start, start + _HASH_BATCH_SIZE)
            keys[chunk] = mix64(keys[chunk] * HASH_INCREMENT + word_hashes[chunk])


def _get_ngram_keys(length: int, lot: pa.RecordBatch) -> np.ndarray:
    return next(
        keys for n, keys in enumerate(_iter_ngram_keys(lot), start=1) if n == length
    )


def _scores(
    heads: Sequence[Broadcast[ShardHeads]],
    n_texts: int,
    mass: float,
    smoothing: Smoothing,
    lot: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    counts_by_order = (
        broadcast.value.counts(
            keys, answers.filter(pc.equal(answers["length"], length))
        )
        for length, (broadcast, keys) in enumerate(
            zip(heads, _iter_ngram_keys(lot)), start=1
        )
    )
    starts = _text_starts(lot)
    counts = next(counts_by_order)
    is_known = (counts > 0).astype(np.int64)
    unigram_probs = probs = (counts + 0.5) / mass
    for estimated_counts in counts_by_order:
        context_counts = _lag_within_text(counts, starts, n_texts)
        counts = np.minimum(estimated_counts, np.minimum(context_counts, counts))
        probs = smoothing.mix(probs, counts, context_counts)
    per_token = {
        "n_known": is_known,
        "base_score": np.log10(unigram_probs),
        "score": np.log10(probs),
    }
    per_text = {
        name: np.add.reduceat(values, starts) for name, values in per_token.items()
    }
    return pa.table(
        {"doc_id": lot["doc_ids"][0].values, "n_tokens": lot["lengths"][0].values}
        | per_text
    )
