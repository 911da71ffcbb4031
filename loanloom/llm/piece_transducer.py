"""A SentencePiece model as a weighted finite-state transducer (WFST) from characters to piece ids.

The input is composed with three transducers, whose states are built lazily on first access.

- The normaliser is deterministic, so it simply rewrites the input.
- The lexicon has one arc per piece, plus a byte-fallback arc for out-of-vocabulary characters.
- The weight transducer assigns costs. A unigram piece costs its negated score. BPE scores are merge
  ranks and cannot be summed meaningfully, but a sequence is the BPE encoding if and only if every
  adjacent pair is preserved when encoded in isolation (Berglund et al. 2024). Such compatible pairs
  cost 0, and all others have infinite cost.

The shortest path in the tropical semiring (min, +) matches the SentencePiece library's encoding.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from math import inf

from loanloom.llm.piece_model import SPACE_MARK, PieceType, PieceModel

_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_ARCS = 1_000_000


class State(dict):
    """Lazy transition table that computes and caches `arc(symbol)` on first lookup."""

    def __init__(self, arc: Callable):
        super().__init__()
        self.arc = arc

    def __missing__(self, symbol: str):
        return self.setdefault(symbol, self.arc(symbol))


def _prefixes(strings: dict[str, object]) -> set[str]:
    return {string[:end] for string in strings for end in range(1, len(string) + 1)}


def _merge_history(
    scores: dict[str, float], piece: str
) -> list[tuple[str, str, float]]:
    """Run BPE on a piece's characters and return (first symbol, last symbol, next merge score) for each step."""
    symbols, steps = list(piece), []
    while not steps or steps[-1][2] > -inf:
        merge_scores = [
            scores.get(left + right, -inf) for left, right in pairwise(symbols)
        ] or [-inf]
        best_idx = merge_scores.index(max(merge_scores))
        steps.append((symbols[0], symbols[-1], merge_scores[best_idx]))
        symbols[best_idx : best_idx + 2] = ["".join(symbols[best_idx : best_idx + 2])]
    return steps


class PieceTransducer:
    """A model's normaliser, lexicon and weight transducers. Only the model is pickled; each task recompiles them."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.ids = model.ids_of(PieceType.NORMAL)
        self.unknown_id = model.kinds.index(PieceType.UNKNOWN)
        self.scores = {
            piece: model.scores[piece_id] for piece, piece_id in self.ids.items()
        }
        self.byte_ids = {
            int(piece[1:-1], 16): piece_id
            for piece, piece_id in model.ids_of(PieceType.BYTE).items()
        }
        self.unknown_weight = (
            0.0 if model.merges else _UNKNOWN_PENALTY - min(self.scores.values())
        )
        self.piece_prefixes = _prefixes(self.ids)
        self.rule_prefixes = _prefixes(model.rules)
        self.rules_stay_in_words = not any(" " in source for source in model.rules)
        self._forget_states()

    def __reduce__(self):
        return PieceTransducer, (self.model,)

    def _forget_states(self) -> None:
        self.rewrites = State(lambda text: "".join(self._rewritten(text)))
        self.lexicon = State(
            lambda context: (
                State(partial(self._lexicon_state, context)),
                self._arcs_into(context),
            )
        )
        self.weights = State(
            lambda prev_piece: State(partial(self._weight, prev_piece))
        )
        self.histories = State(partial(_merge_history, self.scores))

    def _rewritten(self, text: str) -> Iterator[str]:
        """Yield the longest matching rule's replacement at each position, or the character if no rule matches."""
        start = 0
        while start < len(text):
            end = match_end = start + 1
            while end <= len(text) and text[start:end] in self.rule_prefixes:
                match_end = end if text[start:end] in self.model.rules else match_end
                end = end + 1
            yield self.model.rules.get(text[start:match_end], text[start])
            start = match_end

    def normalise(self, text: str) -> str:
        """Apply the model's normalisation rules, followed by its whitespace handling."""
        prefix = " " if text and self.model.adds_prefix else ""
        if self.model.rules:
            per_word = self.rules_stay_in_words
            text = (
                " ".join(map(self.rewrites.__getitem__, text.split(" ")))
                if per_word
                else self.rewrites.arc(text)
            )
        if self.model.squeezes_spaces:
            return (
                (prefix + " ".join(filter(None, text.split(" "))))
                .replace(" ", SPACE_MARK)
                .rstrip(SPACE_MARK)
            )
        return (prefix + text).replace(" ", SPACE_MARK)

    def _lexicon_state(self, context: str, char: str) -> tuple[State, list]:
        """Return the state for the longest input suffix that is a piece prefix, falling back to the last character."""
        context += char
        while len(context) > 1 and context not in self.piece_prefixes:
            context = context[1:]
        return self.lexicon[context]

    def _arcs_into(
        self, context: str
    ) -> list[tuple[int, str | None, State, list[int]]]:
        """Return the incoming arcs, longest first, as (negative start offset, piece, next weights, reversed ids)."""
        pieces = (
            context[start:]
            for start in range(len(context))
            if context[start:] in self.ids
        )
        arcs = [
            (-len(p), p, self.weights[p if self.model.merges else None], [self.ids[p]])
            for p in pieces
        ]
        if context[-1] not in self.ids:
            ids = (
                [self.byte_ids[byte] for byte in context[-1].encode()]
                if self.byte_ids
                else [self.unknown_id]
            )
            arcs.append((-1, None, self.weights[None], ids[::-1]))
        return arcs

    def _weight(self, prev_piece: str | None, piece: str | None) -> float:
        if piece is None:
            return self.unknown_weight
        if not self.model.merges:
            return -self.scores[piece]
        is_reachable = self.histories[piece][-1][0] == piece
        return (
            0.0
            if is_reachable
            and (prev_piece is None or self._stay_apart(prev_piece, piece))
            else inf
        )

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return True if no BPE merge crosses the boundary between the two pieces.

        Replays both merge histories, highest score first, with ties going to the leftmost merge.
        """
        left_steps = iter(self.histories[left])
        right_steps = iter(self.histories[right])
        (_, last, left_score), (first, _, right_score) = next(left_steps), next(
            right_steps
        )
        while (
            boundary_score := self.scores.get(last + first, -inf)
        ) <= left_score or boundary_score < right_score:
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                _, last, left_score = next(left_steps)
            else:
                first, _, right_score = next(right_steps)
        return False

    def shortest_paths(
        self, texts: list[str], prefix_lengths: list[int]
    ) -> tuple[list[int], list[int]]:
        """Encode normalised texts, returning the flattened ids and the offsets of each text's start and the final end.

        `prefix_lengths` gives the number of leading characters each text shares with the previous one.
        The best path to a position does not depend on later input, so paths for that prefix are reused.
        """
        states = [
            self.rewrites,
            *self.weights.values(),
            *(state for state, _ in self.lexicon.values()),
        ]
        if sum(map(len, states)) > _MAX_CACHED_ARCS:
            self._forget_states()
        # Best path per position: (total weight, lexicon state, weight state, last arc's ids, backpointer).
        paths = [
            (0.0, State(partial(self._lexicon_state, "")), self.weights[None], [], None)
        ]
        ids = []
        offsets = [0]
        for text, prefix_length in zip(texts, prefix_lengths):
            del paths[prefix_length + 1 :]
            best_path = paths[prefix_length]
            for char in text[prefix_length:]:
                (state, arcs), min_weight = best_path[1][char], inf
                for start, piece, weights, output in arcs:
                    prev_path = paths[start]
                    if (weight := prev_path[0] + prev_path[2][piece]) < min_weight:
                        best_path = (weight, state, weights, output, prev_path)
                        min_weight = weight
                        # Weights are non-negative, so a zero-weight path is optimal.
                        if not weight:
                            break
                paths.append(best_path)
            reversed_ids = []
            while best_path:
                _, _, _, output, best_path = best_path
                reversed_ids += output
            ids += reversed_ids[::-1]
            offsets.append(len(ids))
        return ids, offsets
