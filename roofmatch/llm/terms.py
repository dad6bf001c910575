"""Extract hashed terms from text: whole words and fixed-length prefixes used as stems."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roofmatch.llm.blocks import TextBlock, make_normalization_table
from roofmatch.llm.hashing import sliding_uint64, hash_spans, mix64
from roofmatch.llm.shingles import distinct_per_row

STEM_BYTES = 4

_NORMALIZATION_TABLE = make_normalization_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def term_sets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's set of term hashes as offsets and flattened values.

    Text is lowercased and split into words on non-alphanumeric ASCII characters.
    """
    texts = pc.cast(
        block.to_arrow(), options=pc.CastOptions(pa.string(), allow_invalid_utf8=True)
    )
    block = TextBlock.of(pc.utf8_lower(texts)).translated(_NORMALIZATION_TABLE)
    starts, ends = block.runs(block.data != ord(" "))
    word_hashes = hash_spans(block.data, starts, ends)
    stem_hashes = mix64(sliding_uint64(block.data)[starts] << 64 - 8 * STEM_BYTES)
    terms = np.column_stack(
        [word_hashes, np.where(ends - starts >= STEM_BYTES, stem_hashes, word_hashes)]
    )
    return distinct_per_row(2 * starts.searchsorted(block.offsets), terms.ravel())
