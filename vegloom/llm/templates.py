"""Template tokenization: lowercase tokens with typed placeholders for numbers, units and names."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vegloom.llm.pieces import hash_strings, split_words

LITERAL, NUMBER, UNIT, NAME = range(4)

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, money and proportion, in the singular.
UNIT_WORDS = """
    millimetre millimeter centimetre centimeter metre meter kilometre kilometer mm cm km
    inch foot yard mile ft milligram gram kilogram tonne ton ounce pound mg kg oz lb
    millilitre milliliter litre liter gallon pint cup ml second minute hour day week month year
    mph kph dollar cent euro yen rupee $ € £ ¥ percent degree % °
""".split()
IRREGULAR_PLURALS = {"inches": "inch", "feet": "foot"}
# Words that are capitalised because they start a sentence, not because they are names.
SENTENCE_OPENERS = """
    a an the this that these those there i he she it we you they his her its our their
    how what when where which who why if in on at for of to from with by after before
    and but or so then each every all is are was were do does did find calculate solve
""".split()

# Matches a number, one character of a script written without spaces, a word, or a unit symbol.
_TOKEN_PATTERN = (
    r"\pN+(?:[.,]\pN+)*|[\p{Han}\p{Hiragana}\p{Katakana}]|[\pL\pM]+|[\p{Sc}%°]"
)
_PUNCTUATION = ".,;:!?\"'()[]*#&|"
_SINGULARS = {
    form: unit for unit in UNIT_WORDS for form in (unit, f"{unit}s")
} | IRREGULAR_PLURALS


@dataclass(frozen=True)
class TemplateTokens:
    """Tokens for a batch of texts, as parallel arrays of hash, kind and source text index."""

    values: np.ndarray
    kinds: np.ndarray
    owner: np.ndarray

    def canonical(self) -> np.ndarray:
        """Return the token hashes with each non-literal replaced by its kind's placeholder."""
        return np.where(
            self.kinds == LITERAL, self.values, self.kinds.astype(np.uint64)
        )


def tokenize_templates(texts: pa.Array) -> TemplateTokens:
    """Tokenize texts, ignoring punctuation and spacing. Each distinct word is analysed once."""
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    tokens = split_words(_tokenize_words(encoded.dictionary))
    hashes, kinds = _classify_tokens(tokens.values)

    tokens_per_entry = tokens.total()
    entry_indices = encoded.indices.to_numpy()
    tokens_per_word = tokens_per_entry[entry_indices]
    offsets = np.cumsum(tokens_per_entry)[entry_indices] - np.cumsum(tokens_per_word)
    token_indices = np.repeat(offsets, tokens_per_word) + np.arange(
        tokens_per_word.sum()
    )
    return TemplateTokens(
        hashes[token_indices],
        kinds[token_indices],
        np.repeat(words.owner, tokens_per_word),
    )


def _tokenize_words(words: pa.Array) -> pa.Array:
    """Convert each word to space-separated tokens. Most words only need punctuation trimmed."""
    words = pc.ascii_trim(words, _PUNCTUATION)
    needs_split = pc.match_substring_regex(words, "[^A-Za-zÀ-ÖØ-öø-ɏЀ-џ]")
    tokenized = pc.replace_substring_regex(
        words.filter(needs_split), f"({_TOKEN_PATTERN})|.", r"\1 "
    )
    return pc.replace_with_mask(words, needs_split, tokenized)


def _classify_tokens(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lower = pc.utf8_lower(tokens)
    first_char = pc.utf8_slice_codeunits(tokens, 0, 1)
    unit = pc.take(
        list(_SINGULARS.values()), pc.index_in(lower, pa.array(list(_SINGULARS)))
    )
    conditions = {
        NUMBER: pc.or_(
            pc.utf8_is_numeric(first_char), pc.is_in(lower, pa.array(NUMBER_WORDS))
        ),
        UNIT: unit.is_valid(),
        NAME: pc.and_not(
            pc.utf8_is_title(tokens), pc.is_in(lower, pa.array(SENTENCE_OPENERS))
        ),
    }
    masks = [
        condition.to_numpy(zero_copy_only=False) for condition in conditions.values()
    ]
    # Sharp s uppercases to "SS", so fold it to "ss" to keep matching case-insensitive.
    casefolded = pc.replace_substring(pc.coalesce(unit, lower), "ß", "ss")
    return hash_strings(casefolded), np.select(masks, list(conditions), LITERAL).astype(
        np.int8
    )
