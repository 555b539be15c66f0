"""Streaming byte-pair encoding (BPE) and decoding, using state machines whose state does not grow with the input.

The output is the same regardless of how the text or token ids are split into chunks.
"""

from __future__ import annotations

import codecs
from array import array
from collections.abc import Iterable

import regex

from tillstar.llm.characters import WordPattern, normalise_nfc, lowercase_per_char
from tillstar.llm.vocabulary import Vocabulary

MAX_CACHED_WORDS = 1 << 18

_MAX_CACHED_WORD_LENGTH = 32
# The word patterns need at most this many characters of lookahead to find a word boundary.
_CONTEXT_LENGTH = 3
# Matches the last character that never composes with a preceding one and is never reordered.
_LAST_STARTER = regex.compile(r"(?V1r)[\p{ccc=0}&&\p{NFC_QC=Y}]")


class EncodingTable(dict):
    """Encoding state shared by all streams of a vocabulary. Also acts as a cache from words to packed token ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.lookahead = vocabulary.lookahead()
        self.words = WordPattern(vocabulary.word_pattern)
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self.specials = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        )
        self.longest_special = max(map(len, special_tokens), default=1)

    def __missing__(self, word: str) -> bytes:
        if len(word) > _MAX_CACHED_WORD_LENGTH:
            return self.finish_word(word.encode())
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        ids = self[word] = array(
            "I", self.vocabulary.merge(word.encode(), complete=True)
        ).tobytes()
        return ids

    def advance(self, partial_word: bytes) -> tuple[bytes, bytes]:
        """Return the stable token ids of a partial word and its remaining bytes (fewer than twice the lookahead).

        Tokens that end at least ``lookahead`` bytes before the end of a window are final. Merging restarts after them,
        because no merge crosses a final token boundary.
        """
        ids = array("I")
        start = 0
        window_size = 2 * self.lookahead
        while len(partial_word) - start >= window_size:
            limit = start + window_size - self.lookahead
            for token in self.vocabulary.merge(
                partial_word[start : start + window_size], complete=False
            ):
                stop = start + len(self.vocabulary.spellings[token])
                if stop > limit:
                    break
                ids.append(token)
                start = stop
        return ids.tobytes(), partial_word[start:]

    def finish_word(self, word: bytes) -> bytes:
        """Encode a complete word of any length, or the remainder of one, as packed token ids."""
        stable_ids, remainder = self.advance(word)
        return (
            stable_ids
            + array("I", self.vocabulary.merge(remainder, complete=True)).tobytes()
        )


class StreamEncoder:
    """Incremental text encoder that emits token ids, packed as unsigned 32-bit integers, as soon as they are stable.

    Each of its four stages keeps a small buffer: a possible special token prefix, a character with its combining marks,
    the last characters before an unresolved word boundary, and the lookahead of a long word.
    """

    def __init__(self, encoding: EncodingTable) -> None:
        self._encoding = encoding
        self._unscanned = self._uncomposed = self._unsplit = ""
        self._unmerged = b""

    @property
    def held(self) -> int:
        """The number of buffered characters and bytes awaiting more input."""
        return (
            len(self._unscanned)
            + len(self._uncomposed)
            + len(self._unsplit)
            + len(self._unmerged)
        )

    def feed(self, chunk: str, last: bool = False) -> bytes:
        """Encode a chunk and return the newly stable ids. ``last`` flushes the encoder so that it can be reused."""
        text, ids, start = self._unscanned + chunk, [], 0
        scan_end = len(text) if last else len(text) - self._encoding.longest_special + 1
        for match in self._encoding.specials.finditer(text):
            if match.start() >= scan_end:
                break
            ids.append(self._encode(text[start : match.start()], last=True))
            ids.append(
                array("I", [self._encoding.vocabulary.special_ids[match[0]]]).tobytes()
            )
            start = match.end()
        scan_end = max(scan_end, start)
        self._unscanned = text[scan_end:]
        return b"".join([*ids, self._encode(text[start:scan_end], last)])

    def _encode(self, chunk: str, last: bool) -> bytes:
        words, partial_word = self._split(self._normalise(chunk, last), last)
        ids = []
        if self._unmerged and words:
            ids.append(
                self._encoding.finish_word(self._unmerged + words.pop(0).encode())
            )
            self._unmerged = b""
        ids += map(self._encoding.__getitem__, words)
        stable_ids, self._unmerged = self._encoding.advance(
            self._unmerged + partial_word.encode()
        )
        return b"".join([*ids, stable_ids])

    def _normalise(self, text: str, last: bool) -> str:
        if self._encoding.vocabulary.composes:
            text = self._uncomposed + text
            starter = None if last else _LAST_STARTER.search(text)
            stop = len(text) if last else starter.start() if starter else 0
            text, self._uncomposed = normalise_nfc(text[:stop]), text[stop:]
        return lowercase_per_char(text) if self._encoding.vocabulary.lowers else text

    def _split(self, chunk: str, last: bool) -> tuple[list[str], str]:
        """Return the complete words and the next fragment of a trailing partial word."""
        text = self._unsplit + chunk
        words = self._encoding.words.findall(text)
        start = stop = len(text)
        while words and not last:
            word_start = text.rfind(words[-1], 0, start)
            if word_start + len(words[-1]) + _CONTEXT_LENGTH <= len(text):
                break
            start = word_start
            stop = word_start + len(words.pop())
        # A long word is a run of one character class, so matching can resume from its last few characters.
        resume_offset = max(start, stop - _CONTEXT_LENGTH)
        self._unsplit = text[resume_offset:]
        return words, text[start:resume_offset]


class DecodingTable(dict):
    """Mapping from token ids to bytes. Unknown ids map to empty bytes.

    If the tokenizer file has no decoder, the raw token strings are joined with spaces, as in the ``tokenizers``
    library, unless ``readable`` is set.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False) -> None:
        self.separator = b"" if readable or vocabulary.has_decoder else b" "
        tokens = vocabulary.token_bytes(readable=not self.separator)
        self.update(
            (token_id, self.separator + token)
            for token_id, token in enumerate(tokens)
            if token
        )

    def __missing__(self, token_id: int) -> bytes:
        return b""


class StreamDecoder:
    """Incremental decoder for the token ids of one text. Buffers up to three bytes of an incomplete character."""

    def __init__(self, decoding: DecodingTable) -> None:
        self._decoding = decoding
        self._unfinished = b""
        self._leading = decoding.separator

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        """Decode the ids and return the newly completed text. Invalid UTF-8 bytes become replacement characters."""
        data = b"".join(map(self._decoding.__getitem__, ids))
        if data:
            data, self._leading = data.removeprefix(self._leading), b""
        data = self._unfinished + data
        text, consumed = codecs.utf_8_decode(data, "replace", last)
        self._unfinished = data[consumed:]
        return text
