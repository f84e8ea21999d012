"""Token counts under a unigram model, with one computation per shared prefix.

A word's best split into vocabulary pieces follows from the best splits of
its prefixes. Distinct words are put into a trie, so a prefix that many words
share is scored once; the node where a word ends stores its token count.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Marks the start of a word in the vocabulary's pieces.
WORD_START = "▁"

#: Nodes after which a task's trie starts anew: about 250 MB.
MAX_NODES = 1_000_000

#: Characters of a word from which on it is counted outside the trie: no other word shares so much with it.
LONG_WORD = 1000

#: A character that is no piece costs this much more than the rarest piece, and one token for each of its bytes.
UNKNOWN_PENALTY = 10.0


def read_vocabulary(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece model file with log-probabilities.

    The file ranks its pieces by how early they were merged, which follows
    frequency; by Zipf's law a piece's probability is one over its rank, in
    proportion. Control, unknown and byte pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


class PrefixTrie(dict):
    """Token counts by word; a missing word is put into the trie and counted.

    Each node holds the best score of its prefix and the tokens of that split.
    """

    def __init__(self, vocabulary: dict[str, float]) -> None:
        super().__init__()
        # Every ending of a piece, with the weight of those that are pieces: a text that ends no piece ends the search.
        self.endings: dict[str, float | None] = {p[i:]: None for p in vocabulary for i in range(len(p))} | vocabulary
        self.longest = max(map(len, vocabulary), default=1)
        self.unknown = min(vocabulary.values(), default=0.0) - UNKNOWN_PENALTY
        self.clear()

    def clear(self) -> None:
        """Forget all words."""
        super().clear()
        self.children: dict[tuple[int, str], int] = {}
        self.score = [0.0]
        self.tokens = [0]

    def count_long(self, word: str) -> int:
        """Tokens of a very long word, from the scores of its last prefixes alone: memory follows the longest piece."""
        window = self.longest + 1
        score, tokens = [0.0] * window, [0] * window
        recent, endings = "", self.endings
        for end, char in enumerate(itertools.chain(WORD_START, word), 1):
            recent = recent[1 - self.longest:] + char if self.longest > 1 else char
            last = (end - 1) % window
            best, used = score[last] + self.unknown, tokens[last] + len(char.encode("utf-8", "surrogatepass"))
            for length in range(1, len(recent) + 1):
                weight = endings.get(recent[-length:], 0.0)
                if weight == 0.0:
                    break
                at = (end - length) % window
                if weight is not None and score[at] + weight > best:
                    best, used = score[at] + weight, tokens[at] + 1
            score[end % window], tokens[end % window] = best, used
        return tokens[end % window]

    def __missing__(self, word: str) -> int:
        if len(word) >= LONG_WORD:
            return self.count_long(word)
        if len(self.score) > MAX_NODES:
            self.clear()
        marked = WORD_START + word
        children, score, tokens, endings = self.children, self.score, self.tokens, self.endings
        path = [0]
        for end, char in enumerate(marked, 1):
            last = path[-1]
            node = children.get((last, char))
            if node is None:
                best, used = score[last] + self.unknown, tokens[last] + len(char.encode("utf-8", "surrogatepass"))
                for start in range(end - 1, -1, -1):
                    weight = endings.get(marked[start:end], 0.0)
                    if weight == 0.0:
                        break
                    if weight is not None and score[path[start]] + weight > best:
                        best, used = score[path[start]] + weight, tokens[path[start]] + 1
                node = children[last, char] = len(score)
                score.append(best)
                tokens.append(used)
            path.append(node)
        self[word] = count = tokens[path[-1]]
        return count


def token_count(text: Column, vocabulary: dict[str, float]) -> Column:
    """Tokens of each text: the sum over its words, which are runs of anything but white space; 0 for null.

    Every task keeps a trie of its own, so nothing is shuffled. The
    vocabulary, a few megabytes, goes along with the tasks.
    """
    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trie = PrefixTrie(vocabulary)
        for texts in batches:
            yield pd.Series([sum(map(trie.__getitem__, (t or "").split())) for t in texts], dtype="int64")

    return counted(text)
