"""Token counts of documents under a unigram vocabulary, with the work shared in a trie."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from changepulse.llm.text_hashes import WHITE_SPACE, pieces, slices, text_bytes

PIECE_FILE = "piece_bpe_32k.model"
WORD_START = "▁"

# Bounds on memory, without effect on the counts: words and characters of a word that share a trie, and words whose
# counts a task remembers.
TRIE_WORDS = 50_000
TRIE_DEPTH = 64
KNOWN_WORDS = 500_000


def read_pieces(tokenizer_dir: str | None = None, file: str = PIECE_FILE) -> dict[str, float]:
    """Log probability of every piece of a vocabulary file.

    The file lists pieces by falling frequency but holds no probabilities, so
    they follow Zipf's law: the piece of rank r is 1/r times as likely as the
    first. ``tokenizer_dir`` defaults to the variable TOKENIZER_DIR.
    """
    import sentencepiece

    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file), "rb") as model:
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model.read())
    names = [vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size())
             if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i))]
    total = math.log(sum(1 / r for r in range(1, len(names) + 1)))
    return {name: -math.log(rank) - total for rank, name in enumerate(names, 1)}


class ForwardTrie:
    """Trie of pre-tokens that holds, at each node, the best segmentation of the prefix ending there.

    A node is scored once, when the first pre-token with that prefix is
    inserted; later ones start from it. Prefixes of more than TRIE_DEPTH
    characters are hardly ever shared: they are scored on the way to the end
    of the word and not stored. A character that no piece covers counts as its
    UTF-8 bytes, at a score below every piece.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores, self.longest = scores, {}  # by last character, the length of the longest piece
        for piece in scores:
            self.longest[piece[-1:]] = max(self.longest.get(piece[-1:], 0), len(piece))
        self.reach = max(self.longest.values(), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10
        self.children: dict[tuple[int, str], int] = {}
        self.best, self.tokens = [0.0], [0]

    def insert(self, word: str) -> int:
        """Number of tokens in the best segmentation of ``word``."""
        node, best, tokens = 0, [0.0], [0]
        for end, character in enumerate(word[:TRIE_DEPTH], 1):
            child = self.children.get((node, character))
            if child is None:
                self._extend(word, end, best, tokens)
                child = self.children[node, character] = len(self.best)
                self.best.append(best[-1])
                self.tokens.append(tokens[-1])
            else:
                best.append(self.best[child])
                tokens.append(self.tokens[child])
            node = child
        for low in range(TRIE_DEPTH, len(word), 4096):
            best, tokens = best[-self.reach :], tokens[-self.reach :]
            part = word[max(0, low - self.reach) : low + 4096]
            for end in range(min(low, self.reach) + 1, len(part) + 1):
                self._extend(part, end, best, tokens)
        return tokens[-1]

    def _extend(self, word: str, end: int, best: list[float], tokens: list[int]) -> None:
        """Append score and tokens of the prefix that ends at ``end``; the lists end with those of the prefix before."""
        character, scores = word[end - 1], self.scores
        size = len(character.encode())
        top, count = best[-1] + size * self.unknown, tokens[-1] + size
        for length in range(min(self.longest.get(character, 0), end, len(best)), 0, -1):
            score = scores.get(word[end - length : end])
            if score is not None and (score := score + best[-length]) > top:
                top, count = score, tokens[-length] + 1
        best.append(top)
        tokens.append(count)


def count_tokens(texts: pa.Array, scores: dict[str, float],
                 known: dict[int, int] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Words and tokens of each text; each distinct word of the array is inserted in a trie once.

    ``known`` keeps the tokens of words by their hash, so that arrays that
    follow each other count common words only once.
    """
    known = {} if known is None else known
    data, offsets = text_bytes(texts)
    words = pieces(data, offsets, WHITE_SPACE)
    hashes, firsts, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    keys = hashes.tolist()
    counts = np.array([known.get(key, -1) for key in keys], np.int64)
    new = np.flatnonzero(counts < 0)
    spans = zip(words.starts[firsts[new]].tolist(), words.ends[firsts[new]].tolist(), new.tolist(), strict=True)
    order = sorted((WORD_START + data[a:b].tobytes().decode(), i) for a, b, i in spans)
    if len(known) + len(order) > KNOWN_WORDS:
        known.clear()
    for low in range(0, len(order), TRIE_WORDS):  # sorted words share prefixes; a bounded trie bounds memory
        trie = ForwardTrie(scores)
        for word, i in order[low : low + TRIE_WORDS]:
            counts[i] = known[keys[i]] = trie.insert(word)
    sums = np.concatenate(([0], np.cumsum(counts[which])))
    return words.counts(), sums[words.bounds[1:]] - sums[words.bounds[:-1]]


def with_token_counts(docs: DataFrame, scores: dict[str, float], text: str = "text",
                      into: str = "counts") -> DataFrame:
    """Add the struct column ``into`` with ``n_words`` and ``n_tokens`` of the whole text.

    Words are cut at ASCII white space and start with the mark of a word
    start; white space itself is no token. Null and empty texts count 0.
    Rows and other columns stay, except a column named like ``into``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    @F.arrow_udf(StructType([StructField("n_words", LongType()), StructField("n_tokens", LongType())]))
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[int, int] = {}
        for texts in batches:
            parts = [count_tokens(part, shared.value, known) for part in slices(texts)] or [(np.zeros(0, np.int64),) * 2]
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts, strict=True)],
                                             ["n_words", "n_tokens"])

    return docs.withColumn(into, counted(F.col(text)))
