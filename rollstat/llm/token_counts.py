"""Token counts under a unigram vocabulary, without building the tokens."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from rollstat.llm.common import python_ready
from rollstat.llm.words import WordCache, spaced_words

SPACE = "▁"
UNKNOWN_PENALTY = 10.0  # an unknown character scores this much below the worst piece


class UnigramCounter:
    """Number of pieces on the best-scoring path through a text.

    An Aho-Corasick automaton lists the pieces that end at each character,
    longest first.  The best path to a character keeps its score and its number
    of pieces only.  A later candidate must score strictly more, so among equal
    scores the longest last piece wins, as in the tokenizers library.  A
    character without a piece of its own counts one token for each of its UTF-8
    bytes.
    """

    def __init__(self, pieces: list[tuple[str, float]]) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.by_word = all(SPACE not in piece[1:] or not piece.strip(SPACE) for piece, _ in pieces)
        self.cache = WordCache(self.count_path)

    def count_path(self, text: str) -> int:
        """Pieces of one run of text, which gets a leading space."""
        text = SPACE + text.replace(" ", SPACE)
        ending: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, piece in self.automaton.iter(text):
            ending[end].append(piece)
        scores, counts = [0.0], [0]
        for end, character in enumerate(text):
            best, count = None, 0
            for length, score in ending[end]:
                candidate = scores[end + 1 - length] + score
                if best is None or candidate > best:
                    best, count = candidate, counts[end + 1 - length] + 1
            if character not in self.single:
                candidate = scores[end] + self.unknown
                if best is None or candidate > best:
                    best, count = candidate, counts[end] + len(character.encode())
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; none for null or empty text.

        Where no piece continues past a space, the best path of a text is made
        of the best paths of its words.
        """
        if not text:
            return 0
        return sum(map(self.cache.__getitem__, spaced_words(text))) if self.by_word else self.count_path(text)


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece vocabulary, without its control, unknown and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


@functools.lru_cache(maxsize=2)
def load_counter(model_file: str) -> UnigramCounter:
    return UnigramCounter(read_pieces(model_file))


def count_tokens(documents: DataFrame, model_file: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Rows ``(id_column, n_tokens, n_words)``, one per input row, over whole texts.

    ``n_words`` counts the stretches without white space.  Null and empty texts
    have none of either; null ids stay null and repeated rows repeat.  Other
    columns are not read.  ``model_file`` must exist on every worker.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(model_file)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(counter.count, texts), pa.int64()),
                 pa.array((len(text.split()) if text else 0 for text in texts), pa.int64())],
                [id_column, "n_tokens", "n_words"])

    rows = python_ready(documents).select(id_column, text_column)
    return rows.mapInArrow(count, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, "
                                  "n_tokens bigint, n_words bigint")
