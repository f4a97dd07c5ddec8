"""Count the tokens a unigram tokenizer would make, without making them.

An Aho-Corasick automaton lists every vocabulary piece in a word; a pass over
the word's ends keeps, for each, the best score and the number of pieces that
reach it.  Ties go to the longer last piece, and characters without a piece
count once for each run of them, as the public tokenizer does.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.llm.common import read_corpus, text_of

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
WORD_MEMORY = 400_000

COUNTS = "doc_id bigint, n_tokens bigint, score double"


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a vocabulary file with log-probabilities.

    The file ranks pieces by how early they were merged, so their chances are
    taken to fall with the rank as word frequencies do (Zipf's law).
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ordinary = [
        model.id_to_piece(k)
        for k in range(len(model))
        if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))
    ]
    whole = log(sum(1 / rank for rank in range(1, len(ordinary) + 1)))
    return [(piece, -log(rank) - whole) for rank, piece in enumerate(ordinary, 1)]


class PieceCounter(dict):
    """(number of pieces, score) of each word met, forgotten all at once when full."""

    def __init__(self, pieces: list[tuple[str, float]]) -> None:
        import ahocorasick

        super().__init__()
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> tuple[int, float]:
        if len(self) >= WORD_MEMORY:
            self.clear()
        self[word] = found = self.best(word)
        return found

    def best(self, word: str) -> tuple[int, float]:
        ending: list[list[tuple[int, float]]] = [[] for _ in range(len(word) + 1)]
        if len(self.matches):
            for last, piece in self.matches.iter(word):  # longest first at each end
                ending[last + 1].append(piece)
        scores, counts, unknown = [0.0], [0], [False]
        for end in range(1, len(word) + 1):
            top, start, single = None, end - 1, False
            for length, score in ending[end]:
                reached = score + scores[end - length]
                if top is None or reached > top:
                    top, start = reached, end - length
                single = single or length == 1
            alone = False
            if not single:
                reached = self.unknown + scores[end - 1]
                if top is None or reached > top:
                    top, start, alone = reached, end - 1, True
            scores.append(top)
            counts.append(counts[start] + (not (alone and unknown[start])))
            unknown.append(alone)
        return counts[-1], scores[-1]

    def count(self, text: str) -> tuple[int, float]:
        """Pieces and score of a whole text, each word with the space before it."""
        if not text:
            return 0, 0.0
        parts = text.replace(SPACE, " ").split(" ")
        if not parts[0] and len(parts) > 1:
            del parts[0]
        found = [self[SPACE + part] for part in parts]
        return sum(n for n, _ in found), sum(score for _, score in found)


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """One row per document: doc_id, n_tokens and the score of its best segmentation.

    Takes ``doc_id`` and ``text``; null and empty texts have no tokens, and
    repeated rows are counted each on their own.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(pieces)
        for batch in batches:
            found = [counter.count(text.as_py()) for text in batch.column(1)]
            columns = [pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_tokens", "score"])

    narrow = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_of(docs).alias("text"))
    return narrow.mapInArrow(count, COUNTS)


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document under the 32,000-piece vocabulary."""
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(read_corpus(spark, data_dir), pieces)
