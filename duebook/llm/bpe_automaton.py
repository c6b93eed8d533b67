"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

Construction starts from a single state with a self-loop for each byte and applies the merges in
order (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). Each
merge u + v

1. adds a transition uv parallel to every path u, v, and
2. redirects the u transitions to a copy of their target state that has no v transition.

All transitions for a token share one target state, and each state forbids few tokens, so the tables
store one target per token and the forbidden tokens per state. A state that forbids v also forbids
every token that later merges derive from v as the left operand. Columns are assigned so that these
tokens form a contiguous range.

Each word corresponds to exactly one path. Encoding finds that path, and decoding emits its labels.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

START_STATE = 0
NO_TOKEN = -1


@dataclass(frozen=True)
class TokenAutomaton:
    """Transition tables for the BPE automaton.

    Attributes:
        column: the column index of each token.
        target: the target state of each token's transitions.
        gaps: for each state, the sorted bounds of the column ranges that have no transition.
        next_node: a trie of the labels, mapping ``node << 8 | byte`` to the child node.
        longest_label: for each trie node, the longest token that is a prefix of its bytes.
        shorter_label: for each token, the longest token that is a proper prefix of it.
        length: each token's length in bytes.
    """

    column: Sequence[int]
    target: Sequence[int]
    gaps: Sequence[Sequence[int]]
    next_node: Mapping[int, int]
    longest_label: Sequence[int]
    shorter_label: Sequence[int]
    length: Sequence[int]

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether the tokens are the canonical BPE encoding of their concatenated bytes."""
        state = START_STATE
        for token in tokens:
            if _in_ranges(self.gaps[state], self.column[token]):
                return False
            state = self.target[token]
        return True

    def encode(self, word: bytes) -> list[int]:
        """Encode a word as token ids using longest-match search with backtracking.

        Only one path reaches any position, so dead-end positions are never retried and the
        running time is linear in the length of the word.
        """
        column = self.column
        target = self.target
        gaps = self.gaps
        length = self.length
        path: list[int] = []
        dead_ends: set[int] = set()
        position = 0
        state_gaps = gaps[START_STATE]
        token = self._longest_label_at(word, 0)
        while position < len(word):
            if token == NO_TOKEN:
                dead_ends.add(position)
                last_token = path.pop()
                position -= length[last_token]
                state_gaps = gaps[target[path[-1]] if path else START_STATE]
                token = self.shorter_label[last_token]
            elif (
                _in_ranges(state_gaps, column[token])
                or position + length[token] in dead_ends
            ):
                token = self.shorter_label[token]
            else:
                path.append(token)
                position += length[token]
                state_gaps = gaps[target[token]]
                token = self._longest_label_at(word, position)
        return path

    def _longest_label_at(self, word: bytes, position: int) -> int:
        node, get_child = 0, self.next_node.get
        for index in range(position, len(word)):
            child = get_child(node << 8 | word[index])
            if child is None:
                break
            node = child
        return self.longest_label[node]


def compile_merges(
    vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
) -> TokenAutomaton:
    """Build the automaton from a vocabulary containing all 256 bytes and its merges in rank order.

    Raises:
        ValueError: if a merge uses a token that is not yet defined, or produces a duplicate token.
    """
    vocab_size = max(vocabulary.values()) + 1
    byte_tokens = [vocabulary[bytes([byte])] for byte in range(256)]
    rules = [(vocabulary[u], vocabulary[v], vocabulary[u + v]) for u, v in merges]
    _validate_merge_order(byte_tokens, rules)

    # A token's subtree is the token plus all tokens derived from it as the left operand. Each merge
    # assigns the upper end of the left token's column range to the merged token, so the remaining
    # range covers the left token and its descendants from later merges.
    subtree_size = [1] * vocab_size
    for left, _, merged in reversed(rules):
        subtree_size[left] += subtree_size[merged]
    column = [-1] * vocab_size
    subtree_end = [0] * vocab_size
    next_column = 0
    for token in byte_tokens:
        column[token], subtree_end[token] = (
            next_column,
            next_column + subtree_size[token],
        )
        next_column += subtree_size[token]

    target = [START_STATE] * vocab_size
    gaps = [array("i", [-1, 0])]
    for left, right, merged in rules:
        left_target = target[left]
        if column[left] < 0 or _in_ranges(gaps[left_target], column[right]):
            continue
        gaps.append(_union_range(gaps[left_target], column[right], subtree_end[right]))
        target[merged], target[left] = target[right], len(gaps) - 1
        subtree_end[merged] = subtree_end[left]
        column[merged] = subtree_end[left] = subtree_end[left] - subtree_size[merged]

    reachable = {
        state: index for index, state in enumerate(sorted({START_STATE, *target}))
    }
    labels = {label: token for label, token in vocabulary.items() if column[token] >= 0}
    return TokenAutomaton(
        array("i", column),
        array("i", (reachable[state] for state in target)),
        [gaps[state] for state in reachable],
        *_build_label_trie(labels, vocab_size),
    )


def _validate_merge_order(
    byte_tokens: Sequence[int], rules: Sequence[tuple[int, int, int]]
) -> None:
    known_tokens = set(byte_tokens)
    for rank, (left, right, merged) in enumerate(rules):
        if (
            left not in known_tokens
            or right not in known_tokens
            or merged in known_tokens
        ):
            raise ValueError(
                f"merge {rank} does not make a new token from two earlier ones"
            )
        known_tokens.add(merged)


def _in_ranges(bounds: Sequence[int], column: int) -> bool:
    return bisect_right(bounds, column) % 2 == 1


def _union_range(bounds: array, start: int, end: int) -> array:
    """Return the sorted bounds of the union of the given ranges and ``[start, end)``."""
    first = bisect_left(bounds, start)
    last = bisect_right(bounds, end)
    new_bounds = [
        bound for bound, index in ((start, first), (end, last)) if index % 2 == 0
    ]
    return bounds[:first] + array("i", new_bounds) + bounds[last:]


def _build_label_trie(
    labels: Mapping[bytes, int], vocab_size: int
) -> tuple[dict, array, array, array]:
    next_node: dict[int, int] = {}
    longest = array("i", [NO_TOKEN])
    shorter = array("i", [NO_TOKEN]) * vocab_size
    length = array("i", [0]) * vocab_size
    for label in sorted(labels, key=len):
        node = 0
        for byte in label:
            if (edge_key := node << 8 | byte) not in next_node:
                next_node[edge_key] = len(longest)
                longest.append(longest[node])
            node = next_node[edge_key]
        token = labels[label]
        shorter[token], longest[node], length[token] = longest[node], token, len(label)
    return next_node, longest, shorter, length
