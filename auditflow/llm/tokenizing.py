"""Token ids of whole texts from tokenizer files of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from auditflow.llm.token_counts import byte_characters
from auditflow.llm.word_cache import WordCache

ID_BYTES = 4
SIGNS = "!,.:;?"
MOST_RUNS = 250_000
RUNS_AT_ONCE = 20_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _slices(ids: np.ndarray, words: list[str], ends: np.ndarray) -> dict[str, bytes]:
    """The ids of each word, which end at the given positions."""
    raw, at = ids.tobytes(), [0, *(ends * ID_BYTES).tolist()]
    return dict(zip(words, [raw[a:b] for a, b in zip(at, at[1:])], strict=True))


def _ids(tokenizer, text: str) -> np.ndarray:
    return np.asarray(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


def _letter_words(tokenizer, keeps_space: bool) -> Callable[[list[str]], dict[str, bytes]]:
    """Ids of the words that are letters, perhaps followed by ``SIGNS``.

    Normalizing a text and finding its words takes the library several times as
    long as encoding them.  A run of letters is a word by itself, so it goes
    straight to the library's model.  Tokenizers that see words otherwise, or
    have an added token that may lie in such a word, get no ids here."""
    tokenize, of_byte = tokenizer.model.tokenize, byte_characters()
    lead_symbol = of_byte[ord(" ")]

    @functools.lru_cache(maxsize=10_000)
    def symbols(letter: str) -> str:
        return "".join(of_byte[b] for b in letter.encode())

    @functools.lru_cache(maxsize=1000)
    def alone(text: str) -> bytes:
        return _ids(tokenizer, text).tobytes()

    def run_ids(run: str) -> bytes:
        ids = [token.id for token in tokenize(run)]
        return struct.pack(f"<{len(ids)}I", *ids)

    # Runs return with other signs, after a line feed or as capitals.
    runs: dict[str, bytes] = {}

    def encode(words: list[str]) -> dict[str, bytes]:
        found = {}
        if len(runs) > MOST_RUNS:
            runs.clear()
        for word in words:
            body = word.rstrip(SIGNS)
            letters = body.lstrip(" \n")
            lead = body[: len(body) - len(letters)]
            if not keeps_space and not (letters.isascii() and letters.islower()):
                # A capital sigma has two small forms; the library writes one.
                letters = unicodedata.normalize("NFC", letters).lower() if "\u03a3" not in letters else ""
            if len(lead) > 1 or not letters.isalpha():
                continue
            run = letters if letters.isascii() else "".join(map(symbols, letters))
            if keeps_space and lead == " ":
                run = lead_symbol + run
            if (ids := runs.get(run)) is None:
                ids = runs[run] = run_ids(run)
            if keeps_space and lead == "\n":
                ids = alone(lead) + ids
            found[word] = ids + alone(word[len(body) :]) if len(body) < len(word) else ids
        return found

    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    trial = [" The", "\nThe,", " \u00e9t\u00e9.", "Stra\u00dfe"]
    if all(re.search(rf"[^\w\s{SIGNS}]", t) for t in added) and encode(trial) == {t: alone(t) for t in trial}:
        return encode
    return lambda words: {}


# Other new words are encoded as one text, far faster than one by one.  The two
# functions below tell where each word's ids end; words they leave out are
# encoded alone.


def _kept_space_words(tokenizer) -> Callable[[list[str]], dict[str, bytes]]:
    """For tokenizers that keep white space: a word's first token, and no
    other, starts with its leading space or line feed."""
    leads = np.zeros(tokenizer.get_vocab_size(), bool)
    leads[[i for token, i in tokenizer.get_vocab().items() if token[0] in "\u0120\u010a"]] = True
    plain = re.compile(r"[ \n]\S+")

    def cut(words: list[str]) -> dict[str, bytes]:
        words = [w for w in words if plain.fullmatch(w)]
        if not words:
            return {}
        ids = _ids(tokenizer, "".join(words))
        return _slices(ids, words, np.append(np.flatnonzero(leads[ids])[1:], len(ids)))

    return cut


def _dropped_space_words(tokenizer) -> Callable[[list[str]], dict[str, bytes]]:
    """For tokenizers that drop white space and mark the end of each run of
    letters or signs: letters end once, a comma or full stop once more.  Only
    the normalized word counts, as some letters become a letter and a mark.
    If the ends are not as many as expected, all words are left out."""
    closes = np.zeros(tokenizer.get_vocab_size(), bool)
    closes[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def cut(words: list[str]) -> dict[str, bytes]:
        runs = {}
        for w in words:
            bare = unicodedata.normalize("NFC", w.strip(" \n")).lower()
            if bare.isalpha():
                runs[w] = 1
            elif bare[-1:] in (",", ".") and bare[:-1].isalpha():
                runs[w] = 2
        if not runs:
            return {}
        ids = _ids(tokenizer, " ".join(runs))
        ends, last = np.flatnonzero(closes[ids]), np.cumsum(list(runs.values()))
        return _slices(ids, list(runs), ends[last - 1] + 1) if len(ends) == last[-1] else {}

    return cut


def _spaced_runs(tokenizer) -> Callable[[list[str]], pa.Array]:
    """Ids of runs of letters that follow a space, for byte-level tokenizers
    that keep white space: only a run's first token starts with its space."""
    from tokenizers import Tokenizer, pre_tokenizers

    # The model alone, without a search for words: spaces part the runs.
    model = Tokenizer(tokenizer.model)
    model.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
    symbols = np.array([ord(c) for c in byte_characters()], "<u4")
    symbols[ord("\n")] = ord(" ")
    leads = np.zeros(tokenizer.get_vocab_size(), bool)
    leads[[i for token, i in tokenizer.get_vocab().items() if token[0] == chr(symbols[ord(" ")])]] = True

    def encode(runs: list[str]) -> pa.Array:
        found = [np.zeros(0, "<u4")]
        for at in range(0, len(runs), RUNS_AT_ONCE):
            raw = np.frombuffer((" " + "\n ".join(runs[at : at + RUNS_AT_ONCE])).encode(), np.uint8)
            found.append(_ids(model, symbols[raw].tobytes().decode("utf-32-le")))
        ids = np.concatenate(found)
        ends = np.append(np.flatnonzero(leads[ids]), len(ids)) * ID_BYTES
        if len(ends) != len(runs) + 1:
            return pa.array([_ids(tokenizer, " " + run).tobytes() for run in runs], pa.large_binary())
        return pa.Array.from_buffers(pa.large_binary(), len(runs), [None, pa.py_buffer(ends), pa.py_buffer(ids)])

    return encode


class IdEncoder(WordCache):
    """Ids of whole texts.  ``of_runs`` gives those of runs of letters that
    follow a space, if the tokenizer sees them as words."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], of_runs: Callable[[list[str]], pa.Array] | None):
        super().__init__(encode, b"".join)
        self.of_runs = of_runs

    def column(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text of a column, null as empty.  Words are found,
        told apart and joined as columns: Python sees none of them twice."""
        if not len(texts):
            return
        lists = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " \n"), " ")
        bounds, found = lists.offsets.to_numpy(), lists.values.dictionary_encode()
        words, codes = found.dictionary, found.indices.to_numpy().astype(np.int64)
        # A text's first word has no space before it; see ``_words``.
        first, place = np.unique(codes[bounds[:-1]], return_inverse=True)
        codes[bounds[:-1]] = len(words) + place
        words = pa.concat_arrays([words, pc.binary_join_element_wise("", words.take(pa.array(first)), " ")])
        used = np.bincount(codes, minlength=len(words)) > 0
        words, codes = words.filter(pa.array(used)), (np.cumsum(used) - 1)[codes]

        values, parts, unsafe = self._word_values(words)
        joined = values.take(pa.array(parts[codes].ravel()))
        _, ends, ids = joined.buffers()
        at = np.frombuffer(ends, np.int64)[2 * bounds].tolist()
        ids = memoryview(ids or b"")
        by_chunks = np.logical_or.reduceat(unsafe[codes], bounds[:-1]).tolist()
        for i, (start, end) in enumerate(zip(at, at[1:])):
            yield self._by_chunks(texts[i].as_py()) if by_chunks[i] else bytes(ids[start:end])

    def _word_values(self, words: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Ids of words and parts of them, the two places there that make each
        word, and which words are not safe to be encoded alone."""
        bodies = pc.utf8_rtrim(words, SIGNS)
        if self.of_runs:
            plain = pc.utf8_is_alpha(bodies)
        else:
            plain = pa.array(np.zeros(len(words), bool))
        others = _strings(words.filter(pc.invert(plain)))
        self._learn([others])
        own = [b"" if word == " " else self.spaced[word] for word in others]
        # Letters, perhaps followed by signs, have the ids of the one and the other.
        signs = pc.replace_substring_regex(words.filter(plain), f"^.*[^{SIGNS}]", "").dictionary_encode()
        runs = bodies.filter(plain).dictionary_encode()
        values = [pa.array([b"", *(ids or b"" for ids in own), *self.encode(_strings(signs.dictionary))], pa.large_binary())]
        if len(runs):
            values.append(self.of_runs(_strings(runs.dictionary)))

        plain = plain.to_numpy(zero_copy_only=False)
        parts, unsafe = np.zeros((len(words), 2), np.int64), np.zeros(len(words), bool)
        parts[~plain, 0] = 1 + np.arange(len(own))
        parts[plain, 0] = len(values[0]) + runs.indices.to_numpy()
        parts[plain, 1] = 1 + len(own) + signs.indices.to_numpy()
        unsafe[~plain] = [ids is None for ids in own]
        return pa.concat_arrays(values), parts, unsafe


def _strings(column: pa.Array) -> list[str]:
    return column.to_numpy(zero_copy_only=False).tolist()


@functools.lru_cache(maxsize=1)
def id_encoder(path: str, read_specials: bool = True) -> IdEncoder:
    """Texts to their ids, as little-endian unsigned 32-bit integers; no
    special tokens are added.  Their strings in a text are read as them, or as
    plain text if ``read_specials`` is false.  Kept per worker process and file."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.encode_special_tokens = not read_specials

    keeps_space = bool(tokenizer.encode(" ", add_special_tokens=False).ids)
    of_letters = _letter_words(tokenizer, keeps_space)
    cut_together = (_kept_space_words if keeps_space else _dropped_space_words)(tokenizer)

    def encode(words: list[str]) -> list[bytes]:
        together = of_letters(words)
        together |= cut_together([w for w in words if w not in together])
        return [
            together[w] if w in together
            else np.asarray(tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes()
            for w in words
        ]

    sees_letters = keeps_space and " The" in of_letters([" The"])
    return IdEncoder(encode, _spaced_runs(tokenizer) if sees_letters else None)
