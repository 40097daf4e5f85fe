"""Turning chunks of texts into token ids with the `tokenizers` library, inside a task."""

from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from tillbook.llm.arrays import to_list_array, sizes_to_offsets

# When remembered words and their ids fill this many bytes, the later, rarer half is forgotten.
REMEMBERED_BYTES = 32 << 20
_WORDS_PER_CALL = 256
# A made-up text that a tokenizer must encode as it does its words, to be used word by word.
_PROBE_TEXT = " It's  a\tTest,\nof 12 wörds.\r\n"


class TextEncoder:
    """Encodes each text as a whole, without special tokens, padding or truncation."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts, as a ragged array."""
        encoded = [self._ids(text) for text in texts.to_pylist()]
        sizes = np.fromiter(map(len, encoded), np.int64)
        return np.fromiter(chain.from_iterable(encoded), np.uint32), sizes_to_offsets(
            sizes
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class WordEncoder(TextEncoder):
    """Gives the same ids, for a tokenizer that splits at white space and drops it.

    It calls the tokenizer once for each distinct word, which is several times less work.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        if self._ids(_PROBE_TEXT) != [
            token for word in _PROBE_TEXT.split() for token in self._ids(word)
        ]:
            raise ValueError(
                "This tokenizer encodes white space, so it needs whole texts."
            )
        # With a token of its own, a line break tells apart the words of one call.
        self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._line_break = self._tokenizer.token_to_id("\n")
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = split.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return ids.flatten().to_numpy(), ids.offsets.take(
            split.offsets
        ).to_numpy().astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The list of ids of each of the distinct words."""
        found = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        places = np.full(len(words), -1)
        places[found[found >= 0]] = np.flatnonzero(found >= 0)
        new = words.filter(places < 0)
        places[places < 0] = len(self._words) + np.arange(len(new))

        calls = (
            "\n".join(group) + "\n"
            for group in batched(new.to_pylist(), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, calls)), np.uint32)
        breaks = ids == self._line_break
        offsets = np.append(0, np.flatnonzero(breaks) - np.arange(len(new)))
        known = pa.concat_arrays([self._word_ids, to_list_array(ids[~breaks], offsets)])
        met = pa.concat_arrays([self._words, new])
        kept = (
            len(met) if met.nbytes + known.nbytes < REMEMBERED_BYTES else len(met) // 2
        )
        self._words, self._word_ids = met[:kept], known[:kept]
        return known.take(places)
