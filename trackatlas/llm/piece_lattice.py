"""Build and search the lattice of all segmentations of a text under a SentencePiece model.

A forward Viterbi pass computes the best score of every prefix. This is an exact heuristic for a
backward A-star search, which therefore finds complete paths in score order.

For BPE models, an arc is also penalized for deviating from the merge order. Every prefix has one
unpenalized final piece, so the best path is the model's own encoding and the next best paths are
its closest variants.
"""

from bisect import insort
from collections.abc import Iterator
from functools import cache
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece

from trackatlas.llm import ragged
from trackatlas.llm.merge_order import MergeOrder
from trackatlas.llm.number_index import IntegerHashIndex

SPACE_MARK = "▁"

# Scores are fixed-point integers in units of this many nats, so sums and ties are exact.
SCORE_UNIT = 2.0**-20

# Sentinel score for an unused lattice slot, far below the score of any path.
NO_PATH_SCORE = -(1 << 60)

# Penalty, in nats, for ending a prefix with a different piece than the BPE merges would produce.
# It far exceeds the cost of a rarer or longer segmentation.
DEPARTURE_COST = 1000

# The forward pass is vectorized across segments, one step per byte, up to this length. Few segments
# are longer, and for so few a vectorized step costs thirty times as much as a scalar one.
LOCKSTEP_BYTES = 512


def _model_scores(processor: sentencepiece.SentencePieceProcessor) -> np.ndarray:
    return np.array(
        [processor.get_score(piece) for piece in range(processor.vocab_size())]
    )


def _is_bpe(processor: sentencepiece.SentencePieceProcessor) -> bool:
    """Return whether all model scores are integers, which identifies them as merge priorities."""
    return not np.any(_model_scores(processor) % 1)


def log_probabilities(processor: sentencepiece.SentencePieceProcessor) -> np.ndarray:
    """Return the log probability of each piece.

    Unigram models store these directly. BPE models store merge priorities, which cannot be summed
    meaningfully. They do rank pieces by frequency, so probabilities are estimated with Zipf's law.
    """
    scores = _model_scores(processor)
    if not _is_bpe(processor):
        return scores
    frequencies = 1 / np.searchsorted(np.sort(-scores), -scores, "right")
    return np.log(frequencies / frequencies.sum())


class Vocabulary:
    """A model's pieces as arrays, with a byte-level trie. The last id marks an unused slot."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor):
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(processor.is_byte, self.byte_ids.tolist())):
            raise ValueError(
                "the model must have byte fallback, so that every text has a path"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        text_pieces = {
            piece: processor.id_to_piece(piece).replace(SPACE_MARK, " ").encode()
            for piece in range(processor.vocab_size())
            if not any(check(piece) for check in special_checks)
        }
        surfaces = text_pieces | {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids)
        }
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self.unused = processor.vocab_size()
        self.surfaces = pa.array(
            [surfaces.get(piece, b"") for piece in range(self.unused)]
        )
        self.sizes = np.append(np.diff(ragged.flatten_bytes(self.surfaces)[1]), 1)
        scores = np.rint(log_probabilities(processor) / SCORE_UNIT).astype(np.int64)
        self.scores = np.append(scores, NO_PATH_SCORE)
        self.is_character = np.zeros(self.unused + 1, bool)
        self.is_character[list(text_pieces)] = [
            len(text.decode()) == 1 for text in text_pieces.values()
        ]
        ids = {text.decode(): piece for piece, text in text_pieces.items()}
        self.merges = (
            MergeOrder(ids, _model_scores(processor)) if _is_bpe(processor) else None
        )
        self.departure = round(DEPARTURE_COST / SCORE_UNIT) if self.merges else 0

        prefixes = sorted(
            {text[: n + 1] for text in text_pieces.values() for n in range(len(text))}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)} | {b"": -1}
        self.trie = IntegerHashIndex(
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes]
        )
        self.piece_at = np.full(len(prefixes), self.unused)
        self.piece_at[[nodes[text] for text in text_pieces.values()]] = list(
            text_pieces
        )
        # If two bytes are never adjacent within a piece, every path splits between them.
        self.is_joinable = np.zeros(1 << 16, bool)
        self.is_joinable[[int.from_bytes(p[-2:]) for p in prefixes if len(p) > 1]] = (
            True
        )

    def arc_score(self, prev_piece: int, piece: int) -> int:
        """Score ``piece``, given that the best path to its start ends with ``prev_piece``."""
        follows_merges = (
            not self.merges
            or self.merges.leaves_apart(*np.array([[prev_piece], [piece]]))[0]
        )
        return int(self.scores[piece]) - (0 if follows_merges else self.departure)

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield the last-byte positions and ids of all pieces in the segments, length by length."""
        can_extend = np.ones(len(data) + 1, bool)
        can_extend[offsets] = False
        in_vocabulary = np.zeros(len(data), bool)
        positions = np.arange(len(data))
        nodes = np.full(len(data), -1)
        while len(positions):
            nodes = self.trie.places(256 * nodes + data[positions])
            positions = positions[nodes >= 0]
            nodes = nodes[nodes >= 0]
            pieces = self.piece_at[nodes]
            yield positions[pieces != self.unused], pieces[pieces != self.unused]
            is_character = self.is_character[pieces]
            sizes = self.sizes[pieces[is_character]]
            in_vocabulary[
                ragged.concat_ranges(positions[is_character] + 1 - sizes, sizes)
            ] = True
            is_active = can_extend[positions + 1]
            positions = positions[is_active] + 1
            nodes = nodes[is_active]
        yield np.flatnonzero(~in_vocabulary), self.byte_ids[data[~in_vocabulary]]


class Hypothesis(NamedTuple):
    """A partial path back to byte ``end`` of a segment, with its loss relative to the best path."""

    loss: int
    segment: int
    end: int
    later: tuple | None


class PieceLattice:
    """Lattices for a batch of segments, after the forward pass. Segments must be non-empty.

    Column ``i`` of ``pieces`` lists the pieces that end at byte ``i``. For each segment, ``scores``
    holds the best path's score, and ``regrets`` holds its margin over the second-best path.
    """

    def __init__(self, vocabulary: Vocabulary, segments: pa.Array):
        self._vocabulary = vocabulary
        self._sizes = vocabulary.sizes
        data, self.offsets = ragged.flatten_bytes(segments)
        matches = []
        arc_counts = np.zeros(len(data), np.int16)
        for positions, pieces in vocabulary.matches(data, self.offsets):
            matches.append((arc_counts[positions], positions, pieces))
            arc_counts[positions] += 1
        self.pieces = np.full(
            (arc_counts.max(initial=2), len(data)), vocabulary.unused, np.int32
        )
        for slots, positions, pieces in matches:
            self.pieces[slots, positions] = pieces
        self._filled = arc_counts
        self._forward()

    def _totals(self, pieces: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the best path score to each end position through each piece in its column."""
        vocabulary = self._vocabulary
        starts = ends - self._sizes[pieces]
        totals = self._best[starts] + vocabulary.scores[pieces]
        if not vocabulary.merges:
            return totals

        def follows_merges(*arcs: np.ndarray) -> np.ndarray:
            return vocabulary.merges.leaves_apart(
                self._ending[starts[arcs]], pieces[arcs]
            )

        # Exactly one arc per column follows the merge order, usually the highest-scoring one.
        bpe_slots = totals.argmax(axis=0)
        unresolved = np.flatnonzero(pieces[1] != vocabulary.unused)
        unresolved = unresolved[~follows_merges(bpe_slots[unresolved], unresolved)]
        slots, indices = np.nonzero(pieces[:, unresolved] != vocabulary.unused)
        is_bpe_arc = follows_merges(slots, unresolved[indices])
        bpe_slots[unresolved[indices[is_bpe_arc]]] = slots[is_bpe_arc]
        totals[bpe_slots, np.arange(len(ends))] += vocabulary.departure
        return totals - vocabulary.departure

    def _forward(self) -> None:
        """Compute each prefix's best score, last piece and margin over its second-best path."""
        # Each segment has one entry per byte, plus one for its empty prefix.
        self._best = np.zeros(self.offsets[-1] + len(self.offsets), np.int64)
        self._ending = np.full(len(self._best), self._vocabulary.unused, np.int32)
        margins = np.full(len(self._best), -NO_PATH_SCORE // 2)
        segments = np.arange(len(self.offsets) - 1)
        positions = self.offsets[:-1]
        for _ in range(min(np.diff(self.offsets).max(initial=0), LOCKSTEP_BYTES)):
            pieces = self.pieces[: max(self._filled[positions].max(), 2)].take(
                positions, axis=1
            )
            ends = positions + segments + 1
            columns = np.arange(len(positions))
            totals = self._totals(pieces, ends)
            slots = totals.argmax(axis=0)
            self._best[ends], self._ending[ends] = (
                totals[slots, columns],
                pieces[slots, columns],
            )
            totals[slots, columns] = NO_PATH_SCORE
            prev_margins = margins[ends - self._sizes[self._ending[ends]]]
            margins[ends] = np.minimum(
                prev_margins, self._best[ends] - totals.max(axis=0)
            )
            is_active = positions + 1 < self.offsets[segments + 1]
            segments = segments[is_active]
            positions = positions[is_active] + 1
        self._finish_alone(segments.tolist(), positions.tolist(), memoryview(margins))
        ends = self.offsets[1:] + np.arange(len(self.offsets) - 1)
        self.scores, self.regrets = self._best[ends], margins[ends]

    def _finish_alone(
        self, segments: list[int], positions: list[int], margins: memoryview
    ) -> None:
        """Finish each long segment's forward pass in a scalar loop, resuming at ``positions``."""
        best_scores, last_pieces, sizes = map(
            memoryview, (self._best, self._ending, self._sizes)
        )
        pieces = memoryview(self.pieces)
        arc_counts = memoryview(self._filled)
        arc_score = cache(self._vocabulary.arc_score)
        for segment, first_position in zip(segments, positions):
            for position in range(first_position, self.offsets[segment + 1]):
                end = position + segment + 1
                best = NO_PATH_SCORE
                second_best = NO_PATH_SCORE
                for piece in (
                    pieces[slot, position] for slot in range(arc_counts[position])
                ):
                    start = end - sizes[piece]
                    total = best_scores[start] + arc_score(last_pieces[start], piece)
                    second_best = max(second_best, min(best, total))
                    if total > best:
                        best, last_pieces[end] = total, piece
                best_scores[end] = best
                margins[end] = min(
                    margins[end - sizes[last_pieces[end]]], best - second_best
                )

    def best_paths(self) -> pa.ListArray:
        """Return the piece ids on each segment's best path, the first one that A-star finds."""
        is_end = np.zeros(len(self._best), bool)
        state_offsets = self.offsets + np.arange(len(self.offsets))
        starts = state_offsets[:-1]
        ends = state_offsets[1:] - 1
        while len(ends):
            is_end[ends] = True
            ends = ends - self._sizes[self._ending[ends]]
            starts, ends = starts[ends > starts], ends[ends > starts]
        ends = np.flatnonzero(is_end)
        return ragged.to_list_array(
            self._ending[ends], np.searchsorted(ends, state_offsets)
        )

    def _arcs(self) -> tuple[memoryview, ...]:
        """Return per-byte offsets and the arc ids, sizes and losses, by last byte and then loss."""
        offsets = ragged.sizes_to_offsets(self._filled)
        positions = ragged.parent_indices(offsets)
        pieces = self.pieces[np.arange(len(positions)) - offsets[positions], positions]
        ends = positions + ragged.parent_indices(self.offsets)[positions] + 1
        sizes = self._sizes[pieces]
        losses = (
            self._best[ends]
            - self._best[ends - sizes]
            - self._vocabulary.scores[pieces]
        )
        losses += self._vocabulary.departure * (pieces != self._ending[ends])
        order = np.lexsort([losses, positions])
        return tuple(
            map(memoryview, (offsets, pieces[order], sizes[order], losses[order]))
        )

    def n_best(
        self, chain_offsets: np.ndarray, count: int
    ) -> Iterator[list[tuple[int, dict]]]:
        """Yield the ``count`` best paths through each chain of segments, as (loss, ids by segment).

        ``chain_offsets`` index into the segments. The heuristic is exact, so a hypothesis's current
        loss is also its final loss. The top hypothesis can therefore be completed greedily, and the
        agenda of alternatives can be pruned to the number of paths still needed.
        """
        arc_offsets, pieces, sizes, losses = self._arcs()
        offsets = self.offsets.tolist()
        by_loss = attrgetter("loss")
        for first, stop in zip(chain_offsets.tolist(), chain_offsets[1:].tolist()):
            agenda = [Hypothesis(0, stop - 1, offsets[stop], None)]
            paths = []
            while agenda:
                loss, segment, end, suffix = agenda.pop(0)
                remaining = count - len(paths) - 1
                while segment >= first:
                    best_arc = arc_offsets[end - 1]
                    for arc in range(
                        best_arc + 1, arc_offsets[end] if remaining else 0
                    ):
                        branch_loss = loss + losses[arc]
                        start = end - sizes[arc]
                        if len(agenda) == remaining and branch_loss >= agenda[-1].loss:
                            break
                        branch_segment = segment - (start == offsets[segment])
                        branch = Hypothesis(
                            branch_loss,
                            branch_segment,
                            start,
                            (segment, pieces[arc], suffix),
                        )
                        insort(agenda, branch, key=by_loss)
                        del agenda[remaining:]
                    end = end - sizes[best_arc]
                    suffix = (segment, pieces[best_arc], suffix)
                    segment -= end == offsets[segment]
                paths.append((loss, _ids_by_segment(suffix)))
            yield paths


def _ids_by_segment(path: tuple | None) -> dict[int, list[int]]:
    ids = {}
    while path:
        segment, piece, path = path
        ids.setdefault(segment, []).append(piece)
    return ids
