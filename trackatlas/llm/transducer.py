"""A byte-level BPE tokenizer, compiled into one deterministic transducer that counts tokens.

Three small machines run in series: one spots special strings, one splits characters into
pre-tokens, and one merges bytes. Each holds back only what later input can still change, so their
product is finite. It is far too large to list, and its transitions are compiled when first taken.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# End-of-input sentinel, fed after the last byte of a text.
END = 256

# Suffixes that the byte-level split pattern treats as separate pre-tokens.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

LETTER, NUMBER, SIGN, SPACE = "a1! "

# A prefix with more candidate tokens than this is assumed extendable without checking each one.
SMALL_TOKEN_COUNT = 64

# The number of cached transitions above which the cache is cleared, and the lookup table size.
MAX_TRANSITIONS, TABLE_SIZE = 500_000, 1_000_003


class Merges:
    """The BPE merge state machine. Its state is the bytes after the last confirmed token boundary.

    A token sequence is the BPE encoding of its bytes if and only if all adjacent pairs are
    compatible. Each prefix therefore has a unique last token, derived from shorter prefixes.
    """

    def __init__(self, pairs: Sequence[tuple[bytes, bytes]]):
        self._made = {
            left + right: (rank, len(left)) for rank, (left, right) in enumerate(pairs)
        }
        self._made |= {bytes([byte]): (-1, 0) for byte in range(256)}
        self._tokens = sorted(self._made)
        if len(self._made) != len(pairs) + 256:
            raise ValueError("every token must come from exactly one merge")
        if not all(
            self._is_compatible(*pair, limit=rank) for rank, pair in enumerate(pairs)
        ):
            raise ValueError("every token must be the encoding of its own bytes")
        self.forget()

    def forget(self) -> None:
        """Clear the cache of compiled states."""
        # Candidates per state, as (current token's start offset, previous token, boundary bitmask).
        self._openings = {b"": ((0, b"", 1),)}

    def _is_compatible(
        self, left: bytes, right: bytes, limit: float = float("inf")
    ) -> bool:
        """Return whether both tokens can be built without a merge crossing their boundary."""
        while left:
            rank, split = self._made.get(left + right, (limit, 0))
            if split == len(left) and rank < limit:
                return False
            (left_rank, left_split), (right_rank, right_split) = (
                self._made[left],
                self._made[right],
            )
            if left_rank > right_rank:
                limit, left = left_rank, left[left_split:]
            elif right_rank >= 0:
                limit, right = right_rank + 1, right[:right_split]
            else:
                break
        return True

    def _may_grow(self, before: bytes, prefix: bytes) -> bool:
        start = bisect_left(self._tokens, prefix + b"\x00")
        stop = bisect_left(self._tokens, prefix + b"\xff", start)
        extensions = (self._tokens[i] for i in range(start, stop))
        return stop - start > SMALL_TOKEN_COUNT or any(
            self._is_compatible(before, t) for t in extensions
        )

    def _openings_of(self, pending: bytes) -> tuple:
        if pending not in self._openings:
            candidates = []
            for start, prev_token, boundaries in self._openings_of(pending[:-1]):
                prefix = pending[start:]
                if prefix in self._made and self._is_compatible(prev_token, prefix):
                    end_candidate = (
                        len(pending),
                        prefix,
                        boundaries | 1 << len(pending),
                    )
                if self._may_grow(prev_token, prefix):
                    candidates.append((start, prev_token, boundaries))
            self._openings[pending] = (*candidates, end_candidate)
        return self._openings[pending]

    def feed(self, pending: bytes, data: bytes) -> tuple[bytes, int]:
        """Consume ``data`` and return the next state and the number of newly confirmed tokens."""
        emitted = 0
        for byte in data:
            pending += bytes([byte])
            confirmed_mask = -1
            for _, _, boundaries in self._openings_of(pending):
                confirmed_mask &= boundaries
            pending = pending[confirmed_mask.bit_length() - 1 :]
            emitted += confirmed_mask.bit_count() - 1
        return pending, emitted

    def flush(self, pending: bytes) -> int:
        """Return the number of tokens still pending at the end of a pre-token."""
        return self._openings_of(pending)[-1][2].bit_count() - 1


class State(NamedTuple):
    """Each stage's buffered input, oldest first, and the ``kind`` of the current pre-token."""

    pending: bytes = b""
    kind: str = SPACE
    unsplit: str = ""
    unmatched: str = ""
    undecoded: bytes = b""

    def name(self) -> bytes:
        """Return a key that is stable across tasks and unique among states at one text position."""
        return repr(tuple(self)).encode()


class Transducer:
    """The product machine. State ids are assigned in discovery order; 0 is the initial state."""

    def __init__(self, description: str):
        tokenizer = json.loads(description)
        model = tokenizer["model"]
        pre_tokenizer = tokenizer["pre_tokenizer"] or {}
        self._specials = [token["content"] for token in tokenizer["added_tokens"]]
        unsupported = [
            model["type"] != "BPE"
            or tokenizer["normalizer"]
            or model.get("end_of_word_suffix"),
            pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True),
            pre_tokenizer.get("add_prefix_space"),
            *(
                t["lstrip"] or t["rstrip"] or t["single_word"]
                for t in tokenizer["added_tokens"]
            ),
            *(a != b and a in b for a in self._specials for b in self._specials),
        ]
        if any(unsupported):
            raise ValueError("only plain byte-level BPE tokenizers can be compiled")
        # Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onward.
        alphabet = sorted(map(ord, ByteLevel.alphabet()))
        byte_decoder = dict(
            zip(range(256, 512), (byte for byte in range(256) if byte not in alphabet))
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = Merges(
            [[x.translate(byte_decoder).encode("latin-1") for x in p] for p in pairs]
        )
        self._kinds = {}
        self._forget()

    def _forget(self) -> None:
        self._merges.forget()
        self.states, self._numbers, self._transitions = [State()], {State(): 0}, {}
        self._table = None

    def limit_memory(self) -> None:
        """Clear the caches if ``MAX_TRANSITIONS`` is exceeded, invalidating existing state ids."""
        if len(self._transitions) > MAX_TRANSITIONS:
            self._forget()

    def _kind(self, character: str) -> str:
        """Classify a character with ``tokenizers``, whose Unicode data may differ from Python's."""
        if character not in self._kinds:
            split = ByteLevel(add_prefix_space=False).pre_tokenize_str
            matches = (
                kind
                for kind in (LETTER, NUMBER, SIGN)
                if len(split(kind + character)) == 1
            )
            self._kinds[character] = next(matches, SPACE)
        return self._kinds[character]

    def _split(self, kind: str, unsplit: str, is_last: bool) -> tuple[str, str, list]:
        """Return the new ``kind``, ``unsplit`` and emitted segments (``None`` marks a boundary)."""
        segments = []
        while unsplit:
            consumed, char_kind = 1, self._kind(unsplit[0])
            if char_kind == SPACE:
                if len(unsplit) == 1 and not is_last:
                    break
                # A whitespace run is one pre-token, minus its last character if more text follows.
                ends_run = len(unsplit) > 1 and self._kind(unsplit[1]) != SPACE
                segments += [None] * (ends_run or kind != SPACE) + [unsplit[0]]
                kind = (
                    self._kind(unsplit[1]) if ends_run and unsplit[0] == " " else SPACE
                )
            elif char_kind == kind:
                segments.append(unsplit[0])
            elif suffix := next(filter(unsplit.startswith, CONTRACTIONS), None):
                segments += [None, suffix, None]
                consumed, kind = len(suffix), SPACE
            elif not is_last and any(
                suffix.startswith(unsplit) for suffix in CONTRACTIONS
            ):
                break
            else:
                segments += [None, unsplit[0]]
                kind = char_kind
            unsplit = unsplit[consumed:]
        if unsplit and kind != SPACE:
            return SPACE, unsplit, [*segments, None]
        return kind, unsplit, segments

    def _advance(self, state: State, symbol: int) -> tuple[State, int]:
        pending, kind, unsplit, unmatched, undecoded = state
        emitted, is_last = 0, symbol == END
        if not is_last:
            try:
                unmatched += (undecoded + bytes([symbol])).decode()
            except UnicodeDecodeError:
                return state._replace(undecoded=undecoded + bytes([symbol])), 0
        while unmatched and (
            is_last or not any(x.startswith(unmatched) for x in self._specials)
        ):
            unsplit, unmatched = unsplit + unmatched[0], unmatched[1:]
        if unmatched in self._specials:
            emitted, is_last, unmatched = 1, True, ""
        kind, unsplit, segments = self._split(kind, unsplit, is_last)
        for segment in segments + [None] * is_last:
            if segment is None:
                pending, count = b"", self._merges.flush(pending)
            else:
                pending, count = self._merges.feed(pending, segment.encode())
            emitted += count
        return State() if is_last else State(pending, kind, unsplit, unmatched), emitted

    def _transition(self, key: int) -> int:
        """Map ``state << 9 | symbol`` to ``emitted << 32 | next_state``, caching the result."""
        if key not in self._transitions:
            state, emitted = self._advance(self.states[key >> 9], key & 511)
            if self._numbers.setdefault(state, len(self.states)) == len(self.states):
                self.states.append(state)
            self._transitions[key] = emitted << 32 | self._numbers[state]
        return self._transitions[key]

    def states_after(self, lookbehind: bytes) -> list[int]:
        """Return the possible state ids after a text ending in ``lookbehind``.

        A space followed by a printable character resets the machine, leaving a single state.
        Otherwise, the current token is assumed to start at any position within these bytes.
        """
        spaces = (
            pos
            for pos in range(len(lookbehind) - 2, 0, -1)
            if lookbehind[pos] == ord(" ")
        )
        reset_pos = next((pos for pos in spaces if 32 < lookbehind[pos + 1] < 127), 0)
        reset_pos = (
            0 if any(" " in special for special in self._specials) else reset_pos
        )
        states = set()
        for pos in range(reset_pos, len(lookbehind)):
            if pos == reset_pos > 0 or not reset_pos and lookbehind[pos] >> 6 != 0b10:
                states.add(0)
            states = {
                self._transition(state << 9 | lookbehind[pos]) & 0xFFFFFFFF
                for state in states
            }
        return sorted(states or {0})

    def step(self, states: np.ndarray, symbols) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol and return the next states and emitted token counts."""
        if self._table is None:
            self._table = np.full((TABLE_SIZE, 2), -1)
        keys = states << 9 | symbols
        cached_keys, values = self._table.take(keys % TABLE_SIZE, axis=0).T
        if len(misses := np.flatnonzero(cached_keys != keys)):
            values[misses] = [self._transition(key) for key in keys[misses].tolist()]
            self._table[keys[misses] % TABLE_SIZE] = np.array(
                [keys[misses], values[misses]]
            ).T
        return values & 0xFFFFFFFF, values >> 32

    def run(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        states: np.ndarray,
    ):
        """Process byte spans in lockstep and return their final states and token counts."""
        order = np.argsort(-sizes)
        starts = starts[order]
        states = states[order]
        counts = np.zeros(len(order), np.int64)
        active_counts = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)))
        for pos, num_active in enumerate(active_counts.tolist()):
            states[:num_active], emitted = self.step(
                states[:num_active], data[pos:].take(starts[:num_active])
            )
            counts[:num_active] += emitted
        inverse_order = np.argsort(order)
        return states[inverse_order], counts[inverse_order]
