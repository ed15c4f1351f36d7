"""Encode batches of texts as token ids using a public vocabulary file."""

import os
import re
from collections.abc import Callable

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from scullery.llm.ragged import Ragged
from scullery.llm.words import WordCache, Words

Encoder = Callable[[list[str]], list[list[int]]]

_ENCODE_BATCH_SIZE = 256
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_TRAILING_PUNCTUATION = ".,;:!?#$%&*"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_TRAILING_PUNCTUATION}]*)")


def resolve_vocabulary_path(name: str) -> str:
    """Resolve a bare file name against ``TOKENIZER_DIR``, or return a path as is. It must also exist on executors."""
    return (
        name
        if os.path.dirname(name)
        else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


class Vocabulary:
    """A tokenizer loaded from a SentencePiece ``.model`` or tokenizers ``.json`` file. Adds no special tokens."""

    def __init__(self, path: str):
        if path.endswith(".model"):
            processor = sentencepiece.SentencePieceProcessor(model_file=path)
            self._encode = lambda texts: processor.encode(texts, num_threads=1)
            self.is_byte = np.array(
                [
                    processor.is_byte(token_id)
                    for token_id in range(processor.vocab_size())
                ]
            )
            self._ignores_spacing = False
        else:
            # Spark allocates one core per task, so a thread pool in every worker would oversubscribe the CPUs.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_file(path)
            self._encode = _build_fast_encoder(tokenizer)
            tokens = (
                tokenizer.id_to_token(token_id) or ""
                for token_id in range(tokenizer.get_vocab_size())
            )
            self.is_byte = np.array(
                [len(token) == 1 and "\xa1" <= token <= "\xff" for token in tokens]
            )
            spaced_ids, first_ids, second_ids = self._encode(
                [" one,\n\t two ", "one,", "two"]
            )
            self._ignores_spacing = spaced_ids == first_ids + second_ids
        self._known = WordCache(self._encode_all)

    def encode(self, texts: Ragged) -> Ragged:
        """Return each text's token ids. If the tokenizer ignores whitespace, each distinct word is tokenized once."""
        if self._ignores_spacing:
            return self.encode_words(*Words.of(texts).coded())
        return self._encode_all(
            [text.decode(errors="replace") for text in texts.to_binary().to_pylist()]
        )

    def encode_words(self, codes: Ragged, unique_words: np.ndarray) -> Ragged:
        """Return each text's token ids, tokenizing every word independently."""
        word_token_ids = self._known.look_up(unique_words).take(codes.values)
        return Ragged(word_token_ids.values, word_token_ids.offsets[codes.offsets])

    def _encode_all(self, texts: list[str]) -> Ragged:
        batches = (
            texts[start : start + _ENCODE_BATCH_SIZE]
            for start in range(0, len(texts) + 1, _ENCODE_BATCH_SIZE)
        )
        return Ragged.stack(
            [
                Ragged.of_lists(self._encode(batch) if batch else [], np.uint32)
                for batch in batches
            ]
        )


def _build_fast_encoder(tokenizer: Tokenizer) -> Encoder:
    """Build an encoder that passes plain Latin words directly to the tokenizer's model, if the ids are identical.

    Normalizing and pre-tokenizing such a word takes twice as long as the merge step, yet only lowercases it
    and splits off punctuation. The fast path is checked against the full pipeline on every character it accepts.
    """

    def encode_full(texts: list[str]) -> list[list[int]]:
        return [
            encoded.ids
            for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
        return encode_full
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    tokenize = tokenizer.model.tokenize
    char_map = {
        ord(char): "".join(dict(pre_tokenize(tokenizer.normalizer.normalize_str(char))))
        for char in _LETTERS
    }

    def encode_fast(text: str) -> list[int]:
        if not (match := _PLAIN_WORD.fullmatch(text)):
            return encode_full([text])[0]
        return [
            token.id
            for part in (match[1].translate(char_map), match[2])
            if part
            for token in tokenize(part)
        ]

    probes = [
        f"{letter}a{letter}{suffix}"
        for letter in _LETTERS
        for suffix in ("", *_TRAILING_PUNCTUATION, _TRAILING_PUNCTUATION)
    ]
    is_equivalent = list(map(encode_fast, probes)) == encode_full(probes)
    return (
        (lambda texts: list(map(encode_fast, texts))) if is_equivalent else encode_full
    )
