"""Segment words into SentencePiece pieces using a relational lattice in Spark SQL.

A word's substrings, up to the length of the longest piece, are joined to the piece table. The matches are the
edges of the word's lattice. They are grouped by word and folded in order of end position, tracking the best
path to each position (Viterbi).

For a unigram model, the best path has the highest total score. BPE scores are merge ranks, so their sum is
meaningless. The BPE segmentation is instead the unique path on which all adjacent pieces are *compatible*:
running BPE on their concatenation yields those same two pieces. The fold rejects every other transition, so its
output exactly matches the ``sentencepiece`` library.

A lattice is a few hundred times the size of its word, so for a very long word, such as a gene sequence, it would not
fit in a row. A UDF runs the same fold incrementally on those words, generating the edges one position at a time.
"""

from __future__ import annotations

import functools
import math
from array import array
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.llm.tasks import chunked_udf
from tickvol.sources import files
from tickvol.workspace import create_small_df

SPACE_MARK = "▁"
MAX_PIECES = 1 << 20
MAX_IN_ROW_WORD_BYTES = 1024

_TARGET_WORD_BYTES_PER_TASK = 1 << 18
_NO_MERGE_RANK = 2**31 - 1
_PIECES_SCHEMA = "piece string, id int, score double, rank int, spines array<bigint>"

# As BPE builds two adjacent pieces, merges grow the last symbol of the left piece and the first of the right piece.
# For each length that a piece's last and first symbols reach, ``spines`` stores the rank at which that symbol is
# created (high 32 bits) and consumed by a merge (low 32 bits). The pieces are incompatible if an edge across their
# boundary joins two such symbols that coexist, and that merge applies before either symbol is consumed.
# Rank ties resolve left to right. In the sorted ``edges``, boundary-crossing edges lie between the two pieces.
_LEFT_SPINE_SQL = "edges[before].spines[2 * (border - merge.start) - 2]"
_RIGHT_SPINE_SQL = "edges[i].spines[2 * (merge.stop - border) - 1]"
_INCOMPATIBLE_SQL = f"""
    zip_with(array(edges[i].start), array(best[edges[i].start]), (border, before) ->
        exists(slice(edges, before + 2, i - before - 1), merge ->
            merge.start < border AND merge.stop > border AND merge.start >= edges[before].start
            AND merge.rank < ({_LEFT_SPINE_SQL} & {_NO_MERGE_RANK}) AND merge.rank <= ({_RIGHT_SPINE_SQL} & {_NO_MERGE_RANK})
            AND shiftright({_RIGHT_SPINE_SQL}, 32) < ({_LEFT_SPINE_SQL} & {_NO_MERGE_RANK})
            AND shiftright({_LEFT_SPINE_SQL}, 32) <= ({_RIGHT_SPINE_SQL} & {_NO_MERGE_RANK})))[0]
"""

# Both forward passes return a backpointer per position: the index of the last edge on the best path to it. Spark
# copies the accumulator at every step, so it is kept minimal. The single-character edge sorts last among the edges
# ending at a position, and needs no check if all the others were rejected.
_BPE_FORWARD_SQL = f"""
    aggregate(sequence(0, size(edges) - 1), array(0), (best, i) -> CASE
        WHEN size(best) > edges[i].stop THEN best
        WHEN edges[i].rank IS NOT NULL AND edges[i].start > 0 AND {_INCOMPATIBLE_SQL} THEN best
        ELSE array_append(best, i) END)
"""
_VITERBI_FORWARD_SQL = """
    aggregate(sequence(0, size(edges) - 1), array(struct(0D AS score, 0 AS edge_no)), (best, i) -> if(
        get(best, edges[i].stop).score >= best[edges[i].start].score + edges[i].score,
        best,
        array_append(slice(best, 1, edges[i].stop),
                     struct(best[edges[i].start].score + edges[i].score AS score, i AS edge_no)))).edge_no
"""
# Backtrack from the end of the word, mapping each edge to its piece id or its byte fallback ids.
_BACKTRACK_SQL = """
    flatten(transform(
        aggregate(reverse(best), slice(best, -1, 1),
                  (path, i) -> if(edges[i].stop = edges[path[0]].start, array_prepend(path, i), path)),
        i -> if(edges[i].id IS NOT NULL, array(edges[i].id), transform(
            regexp_extract_all(hex(substr(word, edges[i].stop, 1)), '..', 0),
            byte -> byte_id + int(conv(byte, 16, 10))))))
"""


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. Pieces use a plain space where the model file has ``SPACE_MARK``.

    Attributes:
        pieces: the id and score of every normal piece.
        first_byte_id: the first of the 256 byte fallback ids, used for out-of-vocabulary characters.
        is_bpe: whether the scores are merge ranks rather than log probabilities.
        leading_space: whether a space is prepended to every non-empty text.
    """

    pieces: Mapping[str, tuple[int, float]]
    first_byte_id: int
    is_bpe: bool
    leading_space: bool = True

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PieceModel:
        """Load a model file. The model must be lossless: byte fallback enabled and no text normalization."""
        model = sentencepiece.SentencePieceProcessor(
            model_proto=files.read_bytes(spark, path)
        )
        probe = model.normalize("ﬁ  A\n").replace(SPACE_MARK, " ")
        if (
            not model.is_byte(model.piece_to_id("<0x00>"))
            or probe.removeprefix(" ") != "ﬁ  A\n"
        ):
            raise ValueError(f"{path} normalizes texts or has no byte fallback")
        normal_ids = (
            piece_id
            for piece_id in range(model.get_piece_size())
            if not any(
                predicate(piece_id)
                for predicate in (model.is_byte, model.is_control, model.is_unknown)
            )
        )
        pieces = {
            model.id_to_piece(i).replace(SPACE_MARK, " "): (i, model.get_score(i))
            for i in normal_ids
        }
        is_bpe = all(score.is_integer() for _, score in pieces.values())
        return cls(pieces, model.piece_to_id("<0x00>"), is_bpe, probe.startswith(" "))

    @property
    def unknown_score(self) -> float:
        """Score of an out-of-vocabulary character: 10 below the lowest piece score, as in the library (0 for BPE)."""
        return (
            0.0
            if self.is_bpe
            else min((score for _, score in self.pieces.values()), default=0.0) - 10
        )


def segment_words(
    words: DataFrame, model: PieceModel, longest_in_row: int = MAX_IN_ROW_WORD_BYTES
) -> DataFrame:
    """Add an ``ids`` column to a materialized table of non-empty ``word`` values. Lattice edges are never shuffled.

    ``longest_in_row`` is the maximum word size, in bytes, for an in-row lattice. It does not affect the result.
    """
    if len(model.pieces) > MAX_PIECES:
        raise ValueError(
            f"the piece table is broadcast, and may have at most {MAX_PIECES} rows"
        )
    broadcast_decoder = words.sparkSession.sparkContext.broadcast(
        _IncrementalLatticeDecoder(model)
    )
    is_long = F.octet_length("word") > longest_in_row
    segment_udf = chunked_udf(
        lambda long_words: broadcast_decoder.value.ids(long_words), "array<int>"
    )
    return _segment_in_rows(words.where(~is_long), model).union(
        words.where(is_long).select("*", segment_udf("word"))
    )


def _segment_in_rows(words: DataFrame, model: PieceModel) -> DataFrame:
    spark = words.sparkSession
    pieces = F.broadcast(create_small_df(spark, _piece_rows(model), _PIECES_SCHEMA))
    # Few pieces are long, so limit each substring to the length of the longest piece with the same suffix.
    max_length_by_suffix = {
        piece[-3:]: len(piece) for piece in sorted(model.pieces, key=len)
    }
    suffixes = F.broadcast(
        create_small_df(
            spark, max_length_by_suffix.items(), "ending string, longest int"
        )
    )
    edges = (
        _repartition_by_word_no(words)
        .withColumn("stop", F.expr("explode(sequence(1, length(word)))"))
        .join(
            suffixes,
            F.expr("ending = substr(word, greatest(stop - 2, 1), least(stop, 3))"),
            "left",
        )
        .withColumn(
            "start",
            F.expr(
                "explode(sequence(greatest(stop - coalesce(longest, 2), 0), stop - 1))"
            ),
        )
        .join(pieces, F.expr("piece = substr(word, start + 1, stop - start)"), "left")
        .where("id IS NOT NULL OR stop - start = 1")
    )
    score = F.coalesce("score", F.lit(model.unknown_score)).alias("score")
    edge = F.struct("stop", "start", "id", score, "rank", "spines")
    lattices = edges.groupBy("word_no").agg(
        *(F.first(name).alias(name) for name in words.columns),
        F.collect_list(edge).alias("lattice"),
    )
    # Bind the sorted edges and backpointers as lambda arguments so they are evaluated once, not on every reference.
    fold_sql = f"transform(array({_BPE_FORWARD_SQL if model.is_bpe else _VITERBI_FORWARD_SQL}), best -> {_BACKTRACK_SQL})[0]"
    ids = F.expr(
        f"transform(array(sort_array(lattice)), edges -> {fold_sql})[0] AS ids"
    )
    return lattices.withColumn("byte_id", F.lit(model.first_byte_id)).select(
        *words.columns, ids
    )


def _repartition_by_word_no(words: DataFrame) -> DataFrame:
    """Add the surrogate key ``word_no``, which is much faster to group by than the word, and repartition by it.

    A lattice is a few hundred times the size of its word, so the partition count is set explicitly, not by Spark.
    """
    n_partitions = math.ceil(
        (words.agg(F.sum(F.octet_length("word"))).first()[0] or 0)
        / _TARGET_WORD_BYTES_PER_TASK
    )
    keyed_words = words.withColumn("word_no", F.monotonically_increasing_id())
    return keyed_words.repartition(
        max(n_partitions, words.sparkSession.sparkContext.defaultParallelism), "word_no"
    )


class _IncrementalLatticeDecoder:
    """Run the lattice folds incrementally, storing one backpointer per position instead of all the edges."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.unknown_score = model.unknown_score

    def ids(self, words: pa.Array) -> pa.ListArray:
        forward_pass = self._by_compatibility if self.model.is_bpe else self._by_score
        return pa.array(
            [self._spell(word, forward_pass(word)) for word in words.to_pylist()],
            pa.list_(pa.int32()),
        )

    def _edges(self, word: str) -> Iterator[tuple[int, list[int]]]:
        """Yield each position with the starts of its incoming edges. The single-character edge comes last."""
        pieces = self.model.pieces
        max_length = self._longest
        for stop in range(1, len(word) + 1):
            yield stop, [
                *(
                    start
                    for start in range(max(stop - max_length, 0), stop - 1)
                    if word[start:stop] in pieces
                ),
                stop - 1,
            ]

    def _by_compatibility(self, word: str) -> array:
        backpointers = array("q", [0])
        for stop, starts in self._edges(word):
            compatible_starts = (
                start
                for start in starts[:-1]
                if self._stay_apart(word[backpointers[start] : start], word[start:stop])
            )
            backpointers.append(next(compatible_starts, stop - 1))
        return backpointers

    def _by_score(self, word: str) -> array:
        backpointers = array("q", [0])
        scores = array("d", [0])
        unknown = (None, self.unknown_score)
        for stop, starts in self._edges(word):
            path_scores = {
                start: scores[start]
                + self.model.pieces.get(word[start:stop], unknown)[1]
                for start in starts
            }
            backpointers.append(max(path_scores, key=path_scores.get))
            scores.append(path_scores[backpointers[-1]])
        return backpointers

    def _spell(self, word: str, backpointers: array) -> list[int]:
        reversed_ids = []
        stop = len(word)
        model = self.model
        while stop:
            piece, stop = word[backpointers[stop] : stop], backpointers[stop]
            byte_ids = (model.first_byte_id + byte for byte in reversed(piece.encode()))
            reversed_ids += (
                [model.pieces[piece][0]] if piece in model.pieces else byte_ids
            )
        return reversed_ids[::-1]

    @functools.cached_property
    def _longest(self) -> int:
        return max(map(len, self.model.pieces), default=1)

    @functools.cached_property
    def _stay_apart(self) -> Callable[[str, str], bool]:
        """Cached predicate for whether BPE on ``left + right`` yields exactly those pieces. ``left`` may be empty."""
        ranks = _merge_ranks(self.model)

        @functools.lru_cache(1 << 16)
        def is_compatible(left: str, right: str) -> bool:
            symbols = list(left + right)
            while (merge := _find_next_merge(symbols, ranks))[0] != _NO_MERGE_RANK:
                symbols[merge[1]] += symbols.pop(merge[1] + 1)
            return symbols == [*filter(None, (left, right))]

        return is_compatible


def _merge_ranks(model: PieceModel) -> dict[str, int]:
    scores = sorted({score for _, score in model.pieces.values()}, reverse=True)
    rank_by_score = {score: rank for rank, score in enumerate(scores, 1)}
    return {
        piece: rank_by_score[score]
        for piece, (_, score) in model.pieces.items()
        if len(piece) > 1
    }


def _find_next_merge(
    symbols: Sequence[str], ranks: Mapping[str, int]
) -> tuple[int, int]:
    """Return the rank and index of the next adjacent pair to merge."""
    pairs = (
        (ranks.get(left + right, _NO_MERGE_RANK), i)
        for i, (left, right) in enumerate(zip(symbols, symbols[1:]))
    )
    return min(pairs, default=(_NO_MERGE_RANK, 0))


def _piece_rows(model: PieceModel) -> Iterator[tuple]:
    ranks = _merge_ranks(model)
    for piece, (piece_id, score) in model.pieces.items():
        if not model.is_bpe:
            yield piece, piece_id, score, None, None
        elif spines := _compute_spines(piece, ranks):
            yield piece, piece_id, 0.0, ranks.get(piece), spines


def _compute_spines(piece: str, ranks: Mapping[str, int]) -> list[int] | None:
    """Compute a piece's spines by replaying its merges. Return None if BPE can never build it from its characters."""
    symbols = list(piece)
    creation_ranks = [0] * len(piece)
    max_rank = 0
    spines = [0] * (2 * len(piece))
    while True:
        rank, pos = _find_next_merge(symbols, ranks)
        max_rank = max(max_rank, rank)
        spines[2 * len(symbols[-1]) - 2] = creation_ranks[-1] << 32 | max_rank
        spines[2 * len(symbols[0]) - 1] = creation_ranks[0] << 32 | max_rank
        if rank == _NO_MERGE_RANK:
            return spines if len(symbols) == 1 else None
        symbols[pos : pos + 2], creation_ranks[pos : pos + 2] = [
            symbols[pos] + symbols[pos + 1]
        ], [max_rank]
