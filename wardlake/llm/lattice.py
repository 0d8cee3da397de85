"""Subword segmentation lattices, marginalised over all segmentations in log space (Kudo, 2018)."""

from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from wardlake.llm.batches import concat_utf8_bytes, slice_by_budget

# Flattens the head of the Zipf distribution used to convert ranks to probabilities.
RANK_OFFSET = 10

LATTICE_CHUNK_BYTES = 256 << 10
WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"


class Pieces:
    """A subword vocabulary stored as a byte trie. A piece may only have a leading space, which marks a word start.

    Every single byte is a piece (byte fallback), so any text has a probability. Bytes missing from ``log_probs`` get
    the probability of its rarest piece. The probabilities are then normalised to sum to 1.
    """

    def __init__(self, log_probs: Mapping[bytes, float]):
        log_probs = dict.fromkeys(
            (bytes([byte]) for byte in range(256)), min(log_probs.values())
        ) | dict(log_probs)
        scores = np.array(list(log_probs.values()))
        self.log_probs = scores - np.logaddexp.reduce(scores)
        prefixes = {
            piece[:length] for piece in log_probs for length in range(len(piece) + 1)
        }
        node_ids = {
            prefix: node_id
            for node_id, prefix in enumerate(
                sorted(prefixes, key=lambda p: (len(p), p))
            )
        }
        # Nodes are numbered breadth-first, so their incoming transitions are sorted and can be binary searched.
        self._steps = np.array(
            [
                node_ids[prefix[:-1]] * 256 + prefix[-1] if prefix else -1
                for prefix in node_ids
            ],
            np.int32,
        )
        self._piece_of_node = np.full(len(node_ids), -1, np.int32)
        self._piece_of_node[[node_ids[piece] for piece in log_probs]] = np.arange(
            len(log_probs)
        )
        self._joined = np.zeros((256, 256), bool)
        for first, second in {prefix[-2:] for prefix in prefixes if len(prefix) > 1}:
            self._joined[first, second] = True

    @classmethod
    def from_sentencepiece(cls, model_file: str | Path) -> "Pieces":
        """Load the vocabulary from a SentencePiece model.

        Unigram model scores are log probabilities. BPE model scores are integers that only rank the pieces, so they
        are converted to probabilities using Zipf's law. BPE places single characters after all merges, so they are
        ranked separately.
        """
        model = SentencePieceProcessor(model_file=str(model_file))
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [
            i
            for i in range(model.vocab_size())
            if not any(check(i) for check in special_token_checks)
        ]
        scores = {
            model.id_to_piece(i).replace(WORD_START, " "): model.get_score(i)
            for i in piece_ids
        }
        if all(score.is_integer() for score in scores.values()):
            for group in (
                [p for p in scores if len(p) == 1],
                [p for p in scores if len(p) > 1],
            ):
                scores |= {
                    piece: -np.log(rank + RANK_OFFSET)
                    for rank, piece in enumerate(group)
                }
        return cls(
            {
                piece.encode(): score
                for piece, score in scores.items()
                if " " not in piece[1:]
            }
        )

    def log_marginals(self, words: pa.Array, log_probs: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        marginals = np.zeros(len(words))
        for lattice, byte_to_word in self._lattices(words):
            np.add.at(
                marginals,
                byte_to_word[lattice.cuts[:-1]],
                lattice.log_marginals(log_probs),
            )
        return marginals

    def expected_counts(self, words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting each segmentation by its posterior probability."""
        chunk_counts = (
            lattice.expected_counts(self.log_probs, word_counts[byte_to_word])
            for lattice, byte_to_word in self._lattices(words)
        )
        return sum(chunk_counts, np.zeros(len(self.log_probs)))

    def matches(
        self, text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, ends and ids of all pieces found in the bytes of ``text``, one piece length at a time."""
        starts = np.arange(len(text), dtype=np.int32)
        ends, nodes = starts, np.zeros_like(starts)
        while len(starts):
            transitions = nodes * 256 + text[ends]
            nodes = np.searchsorted(self._steps[:-1], transitions).astype(np.int32)
            in_trie = self._steps[nodes] == transitions
            starts = starts[in_trie]
            ends = ends[in_trie] + 1
            nodes = nodes[in_trie]
            piece_ids = self._piece_of_node[nodes]
            yield starts[piece_ids >= 0], ends[piece_ids >= 0], piece_ids[
                piece_ids >= 0
            ]
            num_in_bounds = np.searchsorted(ends, len(text))
            starts = starts[:num_in_bounds]
            ends = ends[:num_in_bounds]
            nodes = nodes[:num_in_bounds]

    def _lattices(self, words: pa.Array) -> Iterator[tuple["Lattice", np.ndarray]]:
        """Yield size-bounded lattices over the space-prefixed words, along with the word index of each byte.

        Chunks are split between two bytes that are never adjacent in any piece, possibly inside a very long word.
        """
        prefixed_words = pc.binary_join_element_wise("", words, " ")
        text = np.frombuffer(concat_utf8_bytes(prefixed_words), np.uint8)
        byte_to_word = np.repeat(
            np.arange(len(words), dtype=np.int32),
            pc.binary_length(prefixed_words).to_numpy(),
        )
        split_points = np.append(
            np.flatnonzero(~self._joined[np.roll(text, 1), text]), len(text)
        )
        for chunk in slice_by_budget(np.diff(split_points), LATTICE_CHUNK_BYTES):
            byte_slice = slice(split_points[chunk.start], split_points[chunk.stop])
            yield Lattice(text[byte_slice], self), byte_to_word[byte_slice]


class Lattice:
    """All segmentations of a byte sequence.

    Every path passes through any position that no piece spans, so the marginal factorises at these cut points. The
    segments between them are independent, so the recursion is vectorised across segments, one byte at a time.
    """

    def __init__(self, text: np.ndarray, pieces: Pieces):
        self._size = len(text) + 1
        starts, ends, piece_ids = map(
            np.concatenate, zip(*pieces.matches(text), strict=True)
        )

        crossing_counts = np.cumsum(
            np.bincount(starts + 1, minlength=self._size) - np.bincount(ends)
        )
        self.cuts = np.flatnonzero(crossing_counts == 0).astype(np.int32)
        segment_ids = (np.cumsum(crossing_counts == 0, dtype=np.int32) - 1)[starts]
        depths = starts - self.cuts[segment_ids]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        self._start = starts[order]
        self._end = ends[order]
        self._piece = piece_ids[order]
        self._stretch = segment_ids[order]
        self._bounds = np.append(0, np.cumsum(np.bincount(depths)))

    def log_marginals(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log probability of each segment, summed over its segmentations."""
        return self._forward(log_probs[self._piece])[self.cuts[1:]]

    def expected_counts(
        self, log_probs: np.ndarray, byte_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighted by ``byte_counts``."""
        edge_weights = log_probs[self._piece]
        forward = self._forward(edge_weights)
        log_marginals = forward[self.cuts[1:]]
        forward[self.cuts] = 0
        backward = np.full(self._size, -np.inf)
        backward[self.cuts] = 0
        for depth in range(len(self._bounds) - 2, 0, -1):
            edges = slice(self._bounds[depth], self._bounds[depth + 1])
            starts = self._start[edges]
            np.logaddexp.at(
                backward, starts, edge_weights[edges] + backward[self._end[edges]]
            )
        posteriors = np.exp(
            forward[self._start]
            + edge_weights
            + backward[self._end]
            - log_marginals[self._stretch]
        )
        return np.bincount(
            self._piece, posteriors * byte_counts[self._start], len(log_probs)
        )

    def _forward(self, edge_weights: np.ndarray) -> np.ndarray:
        """Run the forward pass, returning for each position the log probability of the bytes since the previous cut."""
        forward = np.full(self._size, -np.inf)
        for depth in range(len(self._bounds) - 1):
            edges = slice(self._bounds[depth], self._bounds[depth + 1])
            ends = self._end[edges]
            forward[ends] = np.logaddexp(
                forward[ends],
                edge_weights[edges] + (forward[self._start[edges]] if depth else 0),
            )
        return forward
