"""An array-backed SentencePiece vocabulary: piece bytes, log weights and a trie."""

import numpy as np
import pyarrow as pa
import sentencepiece

from roofmatch.llm.tokenizer_files import TokenizerFile

_SPACE_MARK = "▁"


class PieceVocabulary:
    """Lookup tables for encoding and decoding, with the whitespace marker replaced by a space.

    Unigram model scores are log probabilities. BPE model scores are only ranks, so they are
    converted to log probabilities using Zipf's law.
    """

    def __init__(self, model_file: TokenizerFile):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_file.content)
        ids = range(len(model))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_pieces = {
            model.id_to_piece(i).replace(_SPACE_MARK, " "): i
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        byte_ids = {
            int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)
        }
        surfaces = {i: piece.encode() for piece, i in normal_pieces.items()}
        surfaces |= {i: bytes([byte]) for byte, i in byte_ids.items()}
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()

        self.unknown_id = model.unk_id()
        self.surfaces = pa.array([surfaces.get(i, b"") for i in ids], pa.binary())
        self.byte_fallback = len(byte_ids) == 256
        self.fallback_ids = np.array(
            [byte_ids.get(byte, self.unknown_id) for byte in range(256)]
        )
        self.adds_space = model.normalize("a").startswith(_SPACE_MARK)
        self.keeps_words_apart = not any(
            " " in piece.lstrip(" ") for piece in normal_pieces
        )
        self.is_character = np.isin(
            ids, [i for piece, i in normal_pieces.items() if len(piece) == 1]
        )
        scores = np.array([model.get_score(i) for i in ids])
        self.log_weights = _log_weights(scores, np.array(list(normal_pieces.values())))

        states = {b"": 0}
        for piece in normal_pieces:
            for end in range(len(encoded := piece.encode())):
                states.setdefault(encoded[: end + 1], len(states))
        self._steps = np.array(
            [256 * states[prefix[:-1]] + prefix[-1] for prefix in states if prefix]
        )
        self.piece_at_state = np.full(len(states), -1, np.int32)
        self.piece_at_state[[states[piece.encode()] for piece in normal_pieces]] = [
            *normal_pieces.values()
        ]

    def trie(self) -> np.ndarray:
        """Build the transition table, indexed by ``256 * state + byte``. 0 is root and dead state."""
        n_states = len(self.piece_at_state)
        transitions = np.zeros(256 * n_states, np.min_scalar_type(n_states))
        transitions[self._steps] = np.arange(1, n_states)
        return transitions


def _log_weights(scores: np.ndarray, normal_ids: np.ndarray) -> np.ndarray:
    """Compute piece log weights. Fallback pieces get the weight of the rarest normal piece."""
    normal_scores = scores[normal_ids]
    if (normal_scores == normal_scores.round()).all():
        zipf_weights = 1 / (1 + np.argsort(np.argsort(-normal_scores, kind="stable")))
        normal_scores = np.log(zipf_weights / zipf_weights.sum())
    log_weights = np.full(len(scores), normal_scores.min())
    log_weights[normal_ids] = normal_scores
    return log_weights
