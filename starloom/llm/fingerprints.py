"""Rolling-hash fingerprints of word n-grams, vectorized over a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starloom.llm.arrays import concat_ranges

# Odd polynomial hash bases, one for each independent 64-bit lane of a fingerprint.
_HASH_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)
_HASH_MODULUS = 1 << 64


class TokenizedTexts:
    """A batch of texts split on whitespace, with words indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        digests = b"".join(map(xxhash.xxh3_128_digest, vocabulary))
        codes = encoded.indices.to_numpy()
        is_word = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
        text_indices = np.repeat(
            np.arange(len(texts)), tokens.value_lengths().to_numpy()
        )[is_word]

        self._hashes = np.frombuffer(digests, "<u8").reshape(-1, len(_HASH_BASES))
        self._codes = codes[is_word]
        self.counts = np.bincount(text_indices, minlength=len(texts))
        self._firsts = np.cumsum(self.counts) - self.counts

    def places(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return text indices and word offsets for the first ``counts[i]`` words of text ``i``."""
        text_indices = np.repeat(np.arange(len(counts)), counts)
        return text_indices, concat_ranges(np.zeros_like(counts), counts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset of every sliding window of ``width`` words."""
        return self.places(np.maximum(self.counts - width + 1, 0))

    def fingerprints(
        self,
        text_indices: np.ndarray,
        offsets: np.ndarray,
        widths: np.ndarray | int,
        lane: int = 0,
    ) -> np.ndarray:
        """Return a 64-bit hash of each window that depends only on its words and their order."""
        base = _HASH_BASES[lane]
        prefix_sums = np.zeros(len(self._codes) + 1, np.uint64)
        np.cumsum(
            self._hashes[:, lane][self._codes] * self._powers(base), out=prefix_sums[1:]
        )
        starts = self._firsts[text_indices] + offsets
        inverse_powers = self._powers(pow(base, -1, _HASH_MODULUS))[starts]
        return (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self._codes), base, np.uint64))
