"""Token counts under a unigram model, computed once per word prefix.

A unigram tokenizer splits a word into the pieces of highest total score. The
best score of a word's first ``n`` letters depends on nothing after them, so
words with a common prefix share that work: the distinct words of a batch form
a trie, walked depth first, and each node is scored once. Where a word ends,
its number of tokens is stored; a document's count is a sum of look-ups.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

WORD_START = "▁"
STORED_WORDS = 600_000  # the store of a worker is emptied beyond this
COUNT_SCHEMA = "doc_id long, n_words long, n_tokens long"


def ranked_scores(vocabulary_path: str) -> dict[str, float]:
    """Log probabilities of a vocabulary's pieces, by Zipf's law over their order.

    The file lists merged pieces from frequent to rare without probabilities;
    single characters come last there and rank behind them.
    """
    model = SentencePieceProcessor(model_file=vocabulary_path)
    pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())
              if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
    total = math.log(sum(1 / k for k in range(1, len(pieces) + 1)))
    return {piece: -math.log(k) - total for k, piece in enumerate(pieces, 1)}


class UnigramCounter:
    """Numbers of tokens of words under piece ``scores``.

    A character that no piece covers costs one token for each of its UTF-8
    bytes, at a score below that of any piece. Between splits of equal score,
    the one with the longer last piece wins.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10
        self.counts: dict[str, int] = {}

    def learn(self, words: Iterable[str]) -> None:
        """Store the counts of ``words``; sorted order walks their trie depth first."""
        scores, longest, last = self.scores, self.longest, ""
        best, tokens = [0.0], [0]  # of the prefixes on the path to the present node
        for word in sorted(WORD_START + word for word in words):
            shared = len(os.path.commonprefix((last, word)))
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                width = len(word[end - 1].encode("utf-8", "surrogatepass"))
                top, count = best[end - 1] + width * self.unknown, tokens[end - 1] + width
                for begin in range(max(0, end - longest), end):
                    score = scores.get(word[begin:end])
                    if score is not None and best[begin] + score > top:
                        top, count = best[begin] + score, tokens[begin] + 1
                best.append(top)
                tokens.append(count)
            self.counts[word[1:]] = tokens[-1]
            last = word

    def count(self, texts: list[list[str]]) -> list[int]:
        """Tokens of texts given as lists of words."""
        new = {word for words in texts for word in words if word not in self.counts}
        if len(self.counts) + len(new) > STORED_WORDS:
            self.counts.clear()
            new = {word for words in texts for word in words}
        self.learn(new)
        return [sum(map(self.counts.__getitem__, words)) for words in texts]


_COUNTERS: dict[str, UnigramCounter] = {}  # one per worker process


def token_counts(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Words and unigram tokens of every document: doc_id, n_words, n_tokens.

    Words are the parts of a text between white space, each with the mark of a
    word start. Null and empty texts count zero. The vocabulary defaults to
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _COUNTERS:
            _COUNTERS[path] = UnigramCounter(ranked_scores(path))
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                texts = [(text.as_py() or "").split() for text in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(len, texts), pa.int64()), pa.array(_COUNTERS[path].count(texts), pa.int64())],
                    names=["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, COUNT_SCHEMA)
