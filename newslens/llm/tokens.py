"""Token counts by linear longest-match, without building the pieces.

Greedy word pieces are counted by an automaton: the vocabulary's trie, with a
failure link and a popped-token count for every node. When a character does
not continue the current node, the link leads to the node for what is left
after the longest pieces are taken off, and the count says how many those were.
Every character is read once and every link taken pays for one character, so a
word of any length takes time in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

WORD_START = "\u2581"
CACHED_WORDS = 500_000


def load_pieces(path: str) -> list[str]:
    """The text pieces of a SentencePiece model; control and byte pieces are left out."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    ids = range(model.get_piece_size())
    return [model.id_to_piece(i) for i in ids if not any(test(i) for test in special)]


class PieceCounter:
    """Counts the longest-match pieces of words.

    A word starts with ``WORD_START``. A character that no piece covers counts
    as its UTF-8 bytes, as vocabularies with byte fallback encode it.
    """

    def __init__(self, pieces: Iterable[str]):
        costs = dict.fromkeys((p for p in pieces if p), 1)
        for char in {c for p in costs for c in p} - costs.keys():
            costs[char] = len(char.encode("utf-8", "surrogatepass"))
        self.next: list[dict[str, int]] = [{}]
        self.link, self.popped, parents, cost = [0], [0], [(0, "")], [0]
        for piece in sorted(costs, key=len):
            node = 0
            for char in piece:
                if char not in self.next[node]:
                    self.next[node][char] = len(self.next)
                    self.next.append({})
                    parents.append((node, char))
                    cost.append(0)
                node = self.next[node][char]
            cost[node] = costs[piece]
        self.link, self.popped = [0] * len(cost), cost[:]
        # Pieces are added by length, so a node's parent always has a smaller number,
        # but links may lead to any shorter string; a level at a time covers both.
        level = list(self.next[0].values())
        while level:
            for node in level:
                if cost[node]:
                    continue
                parent, char = parents[node]
                at, popped = self.link[parent], self.popped[parent]
                while char not in self.next[at]:
                    popped += self.popped[at]
                    at = self.link[at]
                self.link[node], self.popped[node] = self.next[at][char], popped
            level = [child for node in level for child in self.next[node].values()]
        self.known: dict[bytes, int] = {}

    def count(self, word: str) -> int:
        """Pieces of one word, which must carry its ``WORD_START`` already."""
        node = total = 0
        for char in word:
            while char not in self.next[node]:
                if not node:
                    total += len(char.encode("utf-8", "surrogatepass"))
                    break
                total += self.popped[node]
                node = self.link[node]
            else:
                node = self.next[node][char]
        while node:
            total += self.popped[node]
            node = self.link[node]
        return total

    def count_text(self, text: str | None) -> tuple[int, int]:
        """Words and pieces of a text; words met before are looked up."""
        words = (text or "").encode("utf-8", "surrogatepass").split()
        total = 0
        for word in words:
            found = self.known.get(word)
            if found is None:
                if len(self.known) >= CACHED_WORDS:
                    self.known.clear()
                found = self.count(WORD_START + word.decode("utf-8", "surrogatepass"))
                if len(word) < 64:
                    self.known[word] = found
            total += found
        return len(words), total


def token_counts(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every document row's whole text.

    Words are separated by ASCII white space. Null and empty texts count 0.
    The vocabulary is a fixed file's, so its automaton is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces))

    @F.arrow_udf(StructType([StructField("n_words", LongType()), StructField("n_tokens", LongType())]))
    def counted(texts: pa.Array) -> pa.Array:
        found = [shared.value.count_text(text.as_py()) for text in texts]
        columns = list(zip(*found, strict=True)) or [(), ()]
        return pa.StructArray.from_arrays(
            [pa.array(c, pa.int64()) for c in columns], ["n_words", "n_tokens"]
        )

    return docs.select("doc_id", counted.asNondeterministic()("text").alias("c")).select(
        "doc_id", "c.*"
    )
