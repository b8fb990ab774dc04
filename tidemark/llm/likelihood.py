"""Text likelihood from a subword lattice.

A word can be cut into pieces of an existing subword vocabulary in many ways. Its lattice
probability is the sum over all of them, each weighed by the vocabulary's scores, found by a
forward recursion in log space. A document's probability is the product over its words and its end.

The vocabulary's scores are a prior: two rounds of expectation and maximisation over the words of
the training documents, each as often as it occurs there, fit them to the corpus.

A second score mixes the lattice with plain word counts: with N training tokens of V kinds and c
occurrences,

    P(word) = (c + (V + 1) * lattice(word)) / (N + V + 1)

Counts of words are shuffled, never gathered. Each document is then summed from two sides: words
up to a fixed number, the most frequent, are looked up where the text is read; the long tail is
joined by key.
"""

from __future__ import annotations

import math
import os
from array import array
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import text as tx
from tidemark.llm.quality import id_remainder
from tidemark.llm.tables import stored
from tidemark.sources.tables import read_table

FREQUENT = 1 << 19  # words held by every task at most
END = 0.01  # share that the untrained model gives to the end of a text, with the trust of one token
ROUNDS = 2  # of fitting the pieces' weights to the training words
PRIOR = 1000.0  # words' worth of trust in the vocabulary's own scores
CELLS = 1 << 19  # lattice cells handled at once
LONG_WORD = 1 << 10  # bytes of a word from which on it is followed on its own
STRETCH = 1 << 15  # bytes of such a word whose pieces are looked up at once


class Pieces(NamedTuple):
    """Pieces that begin a word and those that go on, each sorted by hash, with log probabilities."""

    begin: np.ndarray
    begin_weight: np.ndarray
    inner: np.ndarray
    inner_weight: np.ndarray
    longest: int
    more: float  # chance that a piece is followed by another of the same word


def read_pieces(path: str) -> Pieces:
    """The pieces of a vocabulary with its own scores.

    ``path`` is a sentencepiece model. Scores of a unigram vocabulary are log probabilities. A
    vocabulary of merges scores by negative rank instead, in whole numbers, which is turned into a
    probability by Zipf's law. Byte pieces are kept, so every text has a segmentation.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = np.array([model.get_score(i) for i in ids])
    if np.all(scores == np.round(scores)):
        scores = -np.log(np.where([model.is_byte(i) for i in ids], len(ids), -scores) + 10)
    begin, inner = {}, {}
    for i, score in zip(ids, scores):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            for weights in (begin, inner):
                weights.setdefault(bytes([int(piece[1:-1], 16)]), []).append(score)
        elif "▁" in piece[1:] or piece == "▁":
            continue  # white space lies between words
        elif piece[0] == "▁":
            begin.setdefault(piece[1:].encode(), []).append(score)
        else:
            inner.setdefault(piece.encode(), []).append(score)
    out = []
    for weights in (begin, inner):
        weight = np.array([np.logaddexp.reduce(x) for x in weights.values()])
        size = np.array([len(x) for x in weights])
        data, at = np.frombuffer(b"".join(weights), np.uint8), np.r_[0, np.cumsum(size)]
        keys = tx.span_hashes(data, at[:-1], at[1:], fold=False)
        order = np.argsort(keys)
        out += [keys[order], (weight - np.logaddexp.reduce(weight))[order]]
    return Pieces(*out, max(len(x) for x in (*begin, *inner)), 0.5)


def _pieces_ending(word: np.ndarray, low: int, high: int, pieces: Pieces):
    """All pieces that end at the places from ``low`` up to ``high``, in order: end, start, piece and log weight."""
    ends, total, found = np.arange(low, high), np.zeros(high - low, np.uint64), []
    for width in range(1, min(high - 1, pieces.longest) + 1):
        start = ends[max(width - low, 0) :] - width
        total = total[-len(start) :] * tx.MULTIPLIER + tx.BYTE_CODE[word[start]]
        key = tx.mix(total + np.uint64(width))
        for inner, (keys, weights) in enumerate((pieces[:2], pieces[2:4])):
            own = slice(1 if start[0] == 0 else 0, None) if inner else slice(0, 1 if start[0] == 0 else 0)
            piece = np.minimum(np.searchsorted(keys, key[own]), len(keys) - 1)
            hit = np.flatnonzero(keys[piece] == key[own])
            at, piece = start[own][hit], piece[hit]
            found.append((at + width, at, piece, weights[piece] + (np.log(pieces.more) if inner else 0)))
    columns = [np.concatenate(x) for x in zip(*found)]
    order = np.argsort(columns[0], kind="stable")
    return [x[order] for x in columns]


def _follow_long_word(word: np.ndarray, pieces: Pieces, expected=None, times: float = 1) -> float:
    """The lattice of one very long word, of which only stretches are held at once; adds to ``expected`` if given."""
    forward = array("d", [0.0]) + array("d", [-math.inf]) * len(word)
    lows = range(1, len(word) + 1, STRETCH)
    for low in lows:
        high = min(low + STRETCH, len(word) + 1)
        end, start, _, weight = _pieces_ending(word, low, high, pieces)
        cuts = np.searchsorted(end, np.arange(low, high + 1)).tolist()
        start, weight = start.tolist(), weight.tolist()
        for place in range(low, high):
            ways = [forward[start[i]] + weight[i] for i in range(cuts[place - low], cuts[place - low + 1])]
            best = max(ways, default=-math.inf)
            if best > -math.inf:
                forward[place] = best + math.log(sum(math.exp(x - best) for x in ways))
    whole = forward[-1]
    if expected is None or whole == -math.inf:
        return whole
    backward = array("d", [-math.inf]) * len(word) + array("d", [0.0])
    for low in reversed(lows):
        end, start, piece, weight = _pieces_ending(word, low, min(low + STRETCH, len(word) + 1), pieces)
        for e, s, w in zip(reversed(end.tolist()), reversed(start.tolist()), reversed(weight.tolist())):
            onward, known = backward[e] + w, backward[s]
            best = max(onward, known)
            if best > -math.inf:
                backward[s] = best + math.log1p(math.exp(min(onward, known) - best))
        share = times * np.exp(np.frombuffer(forward)[start] + weight + np.frombuffer(backward)[end] - whole)
        for inner in (0, 1):
            own = (start > 0) == bool(inner)
            expected[inner][:] += np.bincount(piece[own], share[own], len(expected[inner]))
    return whole


def lattice(data: np.ndarray, bounds: np.ndarray, pieces: Pieces, count: np.ndarray | None = None):
    """Natural log of each word's probability over all its segmentations.

    With ``count``, how often each word occurs, instead how often each piece is expected to begin a word and to
    go on in one.
    """
    sizes = np.diff(bounds)
    out = np.full(len(sizes), -np.inf)
    expected = np.zeros(len(pieces.begin)), np.zeros(len(pieces.inner))
    stop, more = np.log(1 - pieces.more), np.log(pieces.more)
    order = np.argsort(-sizes, kind="stable")
    first = int(np.count_nonzero(sizes > LONG_WORD))
    for i in order[:first]:
        word = data[bounds[i] : bounds[i + 1]]
        out[i] = stop + _follow_long_word(word, pieces, *(() if count is None else (expected, count[i])))
    while first < len(order) and sizes[order[first]]:
        # Longest first: the words that still have a byte at some place are a prefix.
        size = int(sizes[order[first]])
        group = order[first : first + max(1, CELLS // size)]
        first += len(group)
        group = group[sizes[group] > 0]
        at, left = bounds[group], sizes[group]
        live = np.searchsorted(-left, -np.arange(size + 1), "right")
        forward = np.full((size + 1, len(group)), -np.inf)
        forward[0] = 0
        arcs = []
        for start in range(size):
            keys, weights = pieces[:2] if start == 0 else pieces[2:4]
            total, power = np.zeros(live[start + 1], np.uint64), 1
            for width in range(1, min(size - start, pieces.longest) + 1):
                end = start + width
                n = live[end]
                total = total[:n] + tx.BYTE_CODE[data[at[:n] + end - 1]] * np.uint64(power)
                power = power * int(tx.MULTIPLIER) % (1 << 64)
                key = tx.mix(total + np.uint64(width))
                piece = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                hit = np.flatnonzero(keys[piece] == key)
                piece = piece[hit]
                weight = weights[piece] + (more if start else 0)
                forward[end, hit] = np.logaddexp(forward[end, hit], forward[start, hit] + weight)
                if count is not None:
                    arcs.append((start, end, hit, piece, weight))
        whole = forward[left, np.arange(len(group))]
        out[group] = whole + stop
        if count is not None:
            backward = np.full((size + 1, len(group)), -np.inf)
            backward[left, np.arange(len(group))] = 0
            for start, end, hit, piece, weight in reversed(arcs):
                onward = weight + backward[end, hit]
                backward[start, hit] = np.logaddexp(backward[start, hit], onward)
                share = count[group[hit]] * np.exp(forward[start, hit] + onward - whole[hit])
                expected[start > 0][:] += np.bincount(piece, share, len(expected[start > 0]))
    return out if count is None else expected


def _expect(pieces):
    def expect(batches):
        total = [np.zeros(len(pieces.value.begin)), np.zeros(len(pieces.value.inner))]
        for batch in batches:
            for own, more in zip(total, lattice(*tx.utf8(batch.column(0)), pieces.value, batch.column(1).to_numpy())):
                own += more
        for inner, own in enumerate(total):
            some = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([bool(inner)] * len(some), pa.bool_()), pa.array(some), pa.array(own[some])], ["inner", "piece", "n"])

    return expect


def fit_pieces(words: DataFrame, pieces: Pieces, rounds: int = ROUNDS) -> Pieces:
    """Fit the weights to the ``word`` column, each counting ``c`` times; the old weights are the prior."""
    context = words.sparkSession.sparkContext
    prior = [PRIOR * np.exp(pieces.begin_weight), PRIOR * np.exp(pieces.inner_weight)]
    for _ in range(rounds):
        expected = words.select("word", "c").mapInArrow(_expect(context.broadcast(pieces)), "inner boolean, piece long, n double")
        # At most one row for each piece of the vocabulary.
        rows = expected.groupBy("inner", "piece").agg(F.sum("n").alias("n")).toPandas()
        counts = [x.copy() for x in prior]
        for inner in (0, 1):
            own = rows[rows["inner"] == bool(inner)]
            counts[inner][own["piece"].to_numpy(int)] += own["n"].to_numpy(float)
        begin, inner = counts[0].sum(), counts[1].sum()
        pieces = pieces._replace(
            begin_weight=np.log(counts[0] / begin), inner_weight=np.log(counts[1] / inner), more=float(inner / (begin + inner))
        )
    return pieces


def _count_words(batches):
    for batch in batches:
        for part in tx.slices(batch, "text"):
            data, bounds = tx.utf8(part.column(1))
            w = tx.words(data, bounds)
            keys = tx.word_hashes(data, w)
            learned = part.column(0).to_numpy(zero_copy_only=False)[w.doc]
            order = np.argsort(keys)
            change = np.flatnonzero(np.r_[True, keys[order[1:]] != keys[order[:-1]]]) if len(keys) else np.zeros(0, int)
            some = order[change]
            # The spans of one word each, cut out of the lower-cased text.
            size = w.end[some] - w.start[some]
            at = np.r_[0, np.cumsum(size)]
            take = np.arange(at[-1]) + np.repeat(w.start[some] - at[:-1], size)
            spelled = pa.Array.from_buffers(pa.large_binary(), len(some), [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(tx.LOWER[data[take]])])
            n = np.diff(np.r_[change, len(keys)])
            trained = np.add.reduceat(learned[order].astype(np.int64), change) if len(some) else n
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[some].view(np.int64)), spelled.cast(pa.binary()), pa.array(n), pa.array(trained)], ["key", "word", "n", "c"]
            )


def _add_lattice(pieces):
    def add(batches):
        for batch in batches:
            found = lattice(*tx.utf8(batch.column(1)), pieces.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), batch.column(3), pa.array(found)], ["key", "n", "c", "lattice"])

    return add


def word_counts(docs: DataFrame) -> DataFrame:
    """Every word of ``learned, text`` once: ``key``, ``word``, occurrences ``n`` and those in learned
    texts ``c``. Words reach the shuffle with their counts summed up in each slice of text."""
    counted = docs.mapInArrow(_count_words, "key long, word binary, n long, c long")
    return counted.groupBy("key", "word").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))


_SUMS = ["tokens", "known", "base", "score", "mixed"]


def _sum_documents(frequent, end):
    """One row with a document's sums over frequent words, and one for each other word in it."""

    def sum_up(batches):
        from pyspark import TaskContext

        keys, *known = frequent.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in tx.slices(batch, "text"):
                n = part.num_rows
                data, bounds = tx.utf8(part.column(1))
                w = tx.words(data, bounds)
                key = tx.word_hashes(data, w).view(np.int64)
                at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                found = keys[at] == key
                sums = [np.diff(w.first) + 1, *(tx.row_sums(np.where(found, x[at], 0), w.first) + y for x, y in zip(known, end))]
                rest = np.flatnonzero(~found)
                own = np.arange(row, row + n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own), part.column(0), pa.nulls(n, pa.int64()), *(pa.array(x.astype(np.float64)) for x in sums)],
                    ["row", "doc_id", "key", *_SUMS],
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[w.doc[rest]]), pa.nulls(len(rest), pa.int64()), pa.array(key[rest]), *(pa.nulls(len(rest), pa.float64()) for _ in sums)],
                    ["row", "doc_id", "key", *_SUMS],
                )
                row += n

    return sum_up


def score_likelihood(docs: DataFrame, vocabulary_file: str, divisor: int = 7, held_out: int = 2) -> DataFrame:
    """Log10 probability of every whole text under the lattice model, under word counts, and under both mixed.

    Learns from documents outside the held-out share (id checksum modulo ``divisor`` equal to
    ``held_out``). A text's tokens are its words, A to Z lower-cased, and one end. Returns ``doc_id,
    held_out, n_tokens, n_known, train_tokens, base_score, score, mixed_score``; ``base_score`` adds one to each
    count. Null and blank texts have the end only. Repeated rows are each scored on their own, further columns are
    ignored, an empty table gives no rows, and texts and words may have any length.
    """
    spark = docs.sparkSession
    apart = id_remainder(divisor) == held_out
    words = stored(word_counts(docs.select(F.coalesce(~apart, F.lit(False)).alias("learned"), "text")), "words")
    pieces = spark.sparkContext.broadcast(fit_pieces(words.where("c > 0"), read_pieces(vocabulary_file)))
    words = stored(words.mapInArrow(_add_lattice(pieces), "key long, n long, c long, lattice double"), "vocabulary")
    ends = docs.where(~apart).count()
    size = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    train, kinds = size[0] + ends, size[1] + (ends > 0)
    room = float(train + kinds + 1)
    end_share = (ends + END) / (train + 1)
    c, share = F.col("c"), F.exp("lattice") * (1 - end_share)
    to_base_10 = F.col("lattice") / np.log(10)
    words = words.select(
        "key", "n", (c > 0).cast("double").alias("known"), F.log10((c + 1) / room).alias("base"),
        (to_base_10 + float(np.log10(1 - end_share))).alias("score"),
        # For an unseen word the lattice may be too small for a plain number.
        F.when(c > 0, F.log10((c + (kinds + 1) * share) / room))
        .otherwise(to_base_10 + float(np.log10((1 - end_share) * (kinds + 1) / room))).alias("mixed"),
    )
    end = (float(ends > 0), float(np.log10((ends + 1) / room)), float(np.log10(end_share)), float(np.log10((ends + (kinds + 1) * end_share) / room)))

    # The smallest power of two that at most FREQUENT words reach.
    levels = {r.level: r.words for r in words.groupBy(F.floor(F.log2(F.col("n"))).alias("level")).agg(F.count("*").alias("words")).collect()}
    level = next(k for k in range(65) if sum(v for x, v in levels.items() if x >= k) <= FREQUENT)
    frequent = words.where(F.col("n") >= float(2**level)).select("key", *_SUMS[1:]).toArrow()
    order = np.argsort(frequent["key"].to_numpy())
    table = [frequent[x].to_numpy()[order] for x in ("key", *_SUMS[1:])]
    table = table if len(order) else [np.zeros(1, np.int64), *[np.zeros(1)] * len(end)]
    sums = stored(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _sum_documents(spark.sparkContext.broadcast(table), end), ", ".join(["row long, doc_id long, key long", *(f"{x} double" for x in _SUMS)])
        ),
        "sums",
    )
    tail = (
        sums.where("key is not null").select("row", "key").join(words, "key")
        .select("row", F.lit(None).cast("long").alias("doc_id"), F.lit(0.0).alias("tokens"), *_SUMS[1:])
    )
    total = sums.where("key is null").drop("key").unionByName(tail).groupBy("row").agg(F.max("doc_id").alias("doc_id"), *(F.sum(x).alias(x) for x in _SUMS))
    return total.select(
        "doc_id", apart.alias("held_out"), F.col("tokens").cast("long").alias("n_tokens"), F.col("known").cast("long").alias("n_known"),
        F.lit(train).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score",
        F.col("mixed").alias("mixed_score"),
    )


def document_likelihood(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Likelihood of every row of the documents table. ``tokenizers`` is the folder with the
    vocabulary, by default the one that ``TOKENIZER_DIR`` names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return score_likelihood(read_table(spark, tables_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
