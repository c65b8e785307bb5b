"""Token counts under a unigram vocabulary, with one trie for all pre-tokens of a task.

A pre-token's best segmentation is a shortest path over its prefixes. Pre-tokens that begin
alike share those prefixes, so each prefix is solved once, at its node of the trie.
"""

from __future__ import annotations

import base64
import math
from pathlib import Path

import regex
from pyspark.sql import DataFrame

from cinespark.llm.batches import slices, with_text_columns

# The split pattern published with the byte-level vocabulary: contractions, then runs of
# letters, digits or other characters with one leading space, then white space.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MAX_NODES = 600_000


def read_costs(path: str) -> dict[bytes, int]:
    """The cost of each token of a rank file, as whole thousandths of a nat.

    Ranks follow frequency, so a token's probability is taken to be inverse to its rank
    (Zipf's law); the cost is the negative logarithm of that.
    """
    ranks = [line.split() for line in Path(path).read_bytes().splitlines() if line.strip()]
    scale = math.log(sum(1 / (rank + 1) for rank in range(len(ranks))))
    return {base64.b64decode(t): round(1000 * (math.log(int(r) + 1) + scale)) for t, r in ranks}


class PrefixTrie:
    """A trie of pre-tokens; each node holds its prefix's least cost and that path's tokens."""

    def __init__(self, costs: dict[bytes, int]):
        self.costs = costs
        self.longest = max(map(len, costs))
        self.clear()

    def clear(self) -> None:
        """Forget all pre-tokens, to bound the memory of a long task."""
        self.children: dict[int, int] = {}
        self.best: list[tuple[int, int]] = [(0, 0)]
        self.terminal: dict[str, int] = {}

    def add(self, pre_token: str) -> None:
        """Insert a pre-token and store its number of tokens.

        Of equally cheap segmentations, that with the fewest tokens counts. A byte that the
        vocabulary lacks is a token of its own, dearer than any other.
        """
        data = pre_token.encode("utf-8", "replace")
        costs, longest, children, best = self.costs, self.longest, self.children, self.best
        node, path = 0, [(0, 0)]
        for end in range(1, len(data) + 1):
            key = node << 8 | data[end - 1]
            node = children.get(key, 0)
            if not node:
                cost, tokens = path[-1]
                least = (cost + costs.get(data[end - 1 : end], 100_000), tokens + 1)
                for begin in range(max(0, end - longest), end - 1):
                    piece = costs.get(data[begin:end])
                    if piece is not None:
                        cost, tokens = path[begin]
                        least = min(least, (cost + piece, tokens + 1))
                node = children[key] = len(best)
                best.append(least)
            path.append(best[node])
        self.terminal[pre_token] = path[-1][1]


def with_token_counts(docs: DataFrame, vocabulary: str, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_pre_tokens`` and ``n_tokens`` of each whole text under the rank file ``vocabulary``.

    A null or empty text has 0 of both. Input columns of these names are replaced. The
    driver reads the file and sends its costs to the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_costs(vocabulary))

    def start():
        trie = PrefixTrie(shared.value)
        split = regex.compile(PRE_TOKEN).findall

        def count(bodies: list[bytes]) -> list:
            pieces: list[int] = []
            tokens: list[int] = []
            for a, b in slices(bodies):
                found = [split(body.decode("utf-8", "replace")) for body in bodies[a:b]]
                if len(trie.best) > MAX_NODES:
                    trie.clear()
                for pre_token in set().union(*found) - trie.terminal.keys():
                    trie.add(pre_token)
                pieces += map(len, found)
                tokens += [sum(map(trie.terminal.__getitem__, f)) for f in found]
            return [pieces, tokens]

        return count

    return with_text_columns(docs, "n_pre_tokens bigint, n_tokens bigint", start, keep)
