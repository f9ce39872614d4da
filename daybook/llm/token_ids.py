"""Token ids of whole texts, remembering the ids of words already seen.

Natural text repeats its words, and encoding a word costs far more than looking
it up.  A text is therefore split where the tokenizer never merges across.
"""

from __future__ import annotations

import functools
import re
import struct

WORDS_HELD = 1_000_000  # in each Python worker, about 200 bytes each
LONGEST_HELD = 40  # characters; longer words rarely come again
# White space in Python's eyes that tokenizers treat as ordinary characters.
SEPARATOR_CONTROLS = ("\x1c", "\x1d", "\x1e", "\x1f")
FIRST = "\x1f"  # marks the first word of a text, which no space precedes
BREAK = "\x1e"  # marks a part that begins with white space
ACCENTED = "".join(map(chr, (*range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100))))
# Latin letters that no other letter or mark follows, and the rest of the word.
CORE = re.compile(rf"(\x1f?[A-Za-z{ACCENTED}]++)(?=[\x00-\x7F]|\Z)(.*)", re.DOTALL)


class TokenIds(dict):
    """Ids of texts as little-endian unsigned 32-bit integers; holds those of words."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer, self.words_held = Tokenizer.from_str(definition), WORDS_HELD
        self.model, signs = self.tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False)
        self.signs = {ord(c): signs.pre_tokenize_str(c)[0][0] for c in ACCENTED}  # merges know letters by their bytes
        self.keeps_space = self.encode("a b") != self.encode("a  b")
        self.space_sign = "Ġ" if self.keeps_space else ""
        self.lower = self.encode("A") == self.encode("a")
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.indivisible = (*SEPARATOR_CONTROLS, *special)

    def encode(self, text: str) -> bytes:
        """Ids of a text that is encoded at once."""
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes | None:
        if self.keeps_space and (not word or word[-1].isspace() or word[word[0] == FIRST :][:1].isspace()):
            return None  # a run of white space may go on in the next word
        core = CORE.match(word)
        if core:
            letters, rest = core.groups()
            letters = letters.lower() if self.lower else letters
            ids = self.of_letters(word) if letters == word else self[letters]
            if rest:
                ids += self.after_break(rest) if rest[0].isspace() else self[FIRST + rest]
        else:
            ids = self.encode(word[1:] if word[:1] == FIRST else " " + word if self.keeps_space else word)
        return self.hold(word, ids)

    def of_letters(self, word: str) -> bytes:
        """Ids of a word of letters alone, which go straight to the merges."""
        letters = word[1:] if word[0] == FIRST else self.space_sign + word
        tokens = self.model.tokenize(letters if letters.isascii() else letters.translate(self.signs))
        return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])

    def hold(self, word: str, ids: bytes) -> bytes:
        if len(word) <= LONGEST_HELD:
            if len(self) >= self.words_held:
                self.clear()
            self[word] = ids
        return ids

    def after_break(self, rest: str) -> bytes:
        """Ids of a part that begins with white space other than a separating space."""
        ids = self.get(BREAK + rest)
        return self.hold(BREAK + rest, self.encode(rest)) if ids is None else ids

    def of_text(self, text: str) -> bytes:
        """The same ids as those of the text encoded at once.

        Where the vocabulary keeps white space, a space belongs to the word
        after it, unless more white space follows.
        """
        if any(map(text.__contains__, self.indivisible)):
            return self.encode(text)
        if not self.keeps_space:
            return b"".join(map(self.__getitem__, text.split()))
        try:
            return b"".join(map(self.__getitem__, (FIRST + text).split(" ")))
        except TypeError:  # a word without ids of its own
            return self.encode(text)


@functools.lru_cache(maxsize=1)
def token_ids(definition: str) -> TokenIds:
    """One table of ids for each Python worker."""
    return TokenIds(definition)
